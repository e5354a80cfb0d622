import shutil
from dataclasses import replace
from unittest import mock

import pytest
from pyspark.sql.functions import lit

from orrery.model import LOAD_RECORDS, RUN, RUNS, SNAPSHOTS
from orrery.operators.files import rewrite_touched
from orrery.operators.lookup import Lookup
from orrery.plans.export_dry_runs import DrillStop, make_writer_failing_after
from orrery.plans.upkeep import superseded_files
from orrery.sources import folders
from orrery.sources.store import (
    Transaction,
    PublishConflict,
    open_store,
    create_scratch_store,
)
from orrery.sources.tables import SchemaMismatch, read_validated_input, read_table
from tests.support import call, run, values, write_rows


def make_snapshots_df(spark, *run_ids):
    return spark.createDataFrame(
        [(run_id, 0) for run_id in run_ids], SNAPSHOTS.schema
    ).coalesce(1)


@pytest.fixture
def store(spark, tmp_path):
    empty_store = open_store(spark, tmp_path / "a store with 100% odd name é")
    return (
        Transaction(empty_store)
        .append(SNAPSHOTS, make_snapshots_df(spark, 1))
        .publish()
    )


def test_earlier_versions_remain_readable(spark, store):
    appended = (
        Transaction(store, {"batch": 4})
        .append(SNAPSHOTS, make_snapshots_df(spark, 2))
        .publish()
    )
    Transaction(appended).replace(SNAPSHOTS, make_snapshots_df(spark, 3)).publish()
    latest = open_store(spark, store.root)
    assert values(store.read(SNAPSHOTS), RUN) == [(1,)]
    assert values(appended.read(SNAPSHOTS), RUN) == [(1,), (2,)]
    assert values(latest.read(SNAPSHOTS), RUN) == [(3,)]
    assert (latest.version, latest.marks) == (3, {"batch": 4})


def test_latest_version_is_found_without_directory_listing(spark, store, monkeypatch):
    exists_spy = mock.Mock(wraps=folders.exists)
    monkeypatch.setattr(folders, "exists", exists_spy)
    monkeypatch.delattr(folders, "last_match")
    for version in range(2, 35):
        store = Transaction(store).publish()
        exists_spy.reset_mock()
        assert open_store(spark, store.root).version == version
        assert exists_spy.call_count <= 2 * version.bit_length()


def test_store_opens_when_oldest_versions_are_missing(spark, tmp_path):
    published_store = Transaction(
        replace(open_store(spark, tmp_path), version=40)
    ).publish()
    assert open_store(spark, Transaction(published_store).publish().root).version == 42


def test_failed_transaction_exposes_no_partial_writes(spark, store):
    txn = Transaction(store, {"batch": 1}, writer=make_writer_failing_after(1))
    txn.append(SNAPSHOTS, make_snapshots_df(spark, 2)).append(
        SNAPSHOTS, make_snapshots_df(spark, 3)
    )
    with pytest.raises(DrillStop):
        txn.publish()
    assert open_store(spark, store.root) == store
    assert superseded_files(spark, store.root).count() == 1


def test_concurrent_write_raises_publish_conflict(spark, store):
    Transaction(store).append(SNAPSHOTS, make_snapshots_df(spark, 2)).publish()
    with pytest.raises(PublishConflict):
        Transaction(store).replace(SNAPSHOTS, make_snapshots_df(spark, 3)).publish()
    assert values(read_table(spark, store.root, SNAPSHOTS), RUN) == [(1,), (2,)]


def test_copied_store_reads_its_own_files(spark, store, tmp_path):
    copy_root = shutil.copytree(store.root.removeprefix("file:"), tmp_path / "copy")
    snapshots_df = read_table(spark, str(copy_root), SNAPSHOTS)
    assert values(snapshots_df) == [(1, 0)]
    assert all("/copy/" in path for path in snapshots_df.inputFiles())


def test_only_files_with_a_changed_run_are_rewritten(spark, store):
    partitioned_df = make_snapshots_df(spark, *range(10, 22)).repartitionByRange(4, RUN)
    base_store = Transaction(store).append(SNAPSHOTS, partitioned_df).publish()
    delete_keys = Lookup(make_snapshots_df(spark, 10).select(RUN), [RUN])
    txn = Transaction(base_store)
    rewrite_touched(txn, SNAPSHOTS, delete_keys, delete_keys.others)
    before_df = base_store.read(SNAPSHOTS)
    after_df = txn.publish().read(SNAPSHOTS)
    assert values(after_df, RUN) == [(run_id,) for run_id in (1, *range(11, 22))]
    assert len(before_df.inputFiles()) == 5
    assert len(set(before_df.inputFiles()) & set(after_df.inputFiles())) == 4


def test_file_level_rewrite_rejects_partitioned_table(spark, tmp_path):
    make_snapshots_df(spark, 1, 2).write.partitionBy(RUN).parquet(
        f"{tmp_path}/resultados.parquet"
    )
    store = open_store(spark, create_scratch_store(spark, tmp_path, [SNAPSHOTS]))
    delete_keys = Lookup(make_snapshots_df(spark, 1).select(RUN), [RUN])
    with pytest.raises(ValueError, match="nested folders"):
        rewrite_touched(Transaction(store), SNAPSHOTS, delete_keys, delete_keys.others)


def test_read_table_finds_input_file_next_to_store(spark, tmp_path):
    Transaction(open_store(spark, tmp_path / "run")).publish()
    write_rows(tmp_path / "carga.parquet", LOAD_RECORDS, [call(3, "SINAL")])
    assert values(read_table(spark, str(tmp_path), LOAD_RECORDS), "id_carga") == [(3,)]


def test_scratch_store_is_created_in_shared_folder(spark, tables):
    root = create_scratch_store(spark, tables(simulacao=[run(4)]), [RUNS])
    assert root.startswith(
        folders.qualify_path(spark, folders.get_shared_folder(spark))
    )
    assert values(read_table(spark, root, RUNS), RUN) == [(4,)]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = mock.Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        folders.get_shared_folder(mock.Mock(sparkContext=spark_context, conf={}))
    configured_spark = mock.Mock(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert folders.get_shared_folder(configured_spark) == "hdfs:///shared"
    spark_context.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_input_with_missing_or_mistyped_column_is_rejected(spark, tmp_path):
    spark.range(1).select(lit("7").alias(RUN)).write.parquet(str(tmp_path / "bad"))
    with pytest.raises(
        SchemaMismatch, match="num_simulacao is string.*num_iteracao is missing"
    ):
        read_validated_input(spark, tmp_path / "bad", SNAPSHOTS)
