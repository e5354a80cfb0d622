import pytest
from pyspark.sql.functions import count, count_distinct, lit

from orrery.model import (
    ARCHIVED_BODIES,
    ARCHIVED_SNAPSHOTS,
    BODIES,
    FINAL_BODIES,
    LEDGER,
    RATINGS,
    REVIEW_DATA_TABLES,
    REVIEW_STORE_TABLES,
    REVIEWED_RUNS,
    RUN,
    RUN_STORE_TABLES,
    RUNS,
    SNAPSHOT,
    SNAPSHOTS,
)
from orrery.operators import files
from orrery.plans import cascades, upkeep
from orrery.plans.export import export_runs
from orrery.plans.export_dry_runs import DrillStop
from orrery.sources.store import Transaction, open_store, create_scratch_store
from orrery.sources.tables import read_table
from tests.support import NOW, run, fail_publish_after, values


@pytest.fixture
def fragmented(spark, data_folder, tmp_path):
    bodies_df = read_table(spark, str(data_folder / "sf0.001"), BODIES)
    return (
        Transaction(open_store(spark, tmp_path))
        .append(BODIES, bodies_df.repartition(24))
        .publish()
    )


def files_per_snapshot(store):
    by_snapshot = (
        store.read(BODIES).select(*SNAPSHOT, "_metadata.file_path").groupBy(SNAPSHOT)
    )
    return by_snapshot.agg(
        count("*").alias("rows"), count_distinct("file_path").alias("files")
    )


def test_compaction_preserves_rows_and_keeps_each_snapshot_in_one_file(fragmented):
    compacted = upkeep.compact_table(fragmented, BODIES, file_bytes=60_000)
    assert values(compacted.read(BODIES)) == values(fragmented.read(BODIES))
    assert 1 < len(compacted.read(BODIES).inputFiles()) < 8
    assert {row.files for row in files_per_snapshot(compacted).collect()} == {1}


def test_compaction_splits_only_an_oversized_snapshot(fragmented, monkeypatch):
    monkeypatch.setattr(files, "MAX_ROWS_KEPT_TOGETHER", 1000)
    oversized_df = fragmented.read(BODIES).withColumns(
        {RUN: lit(1), "num_iteracao": lit(1)}
    )
    store = Transaction(fragmented).append(BODIES, oversized_df).publish()
    split_df = files_per_snapshot(upkeep.compact_table(store, BODIES, 60_000)).filter(
        "files > 1"
    )
    assert values(split_df, *SNAPSHOT) == [(1, 1)]


def test_small_file_compaction_skips_large_files(fragmented, monkeypatch):
    monkeypatch.setattr(files, "SMALL_FILE_BYTES", 80_000)
    store = (
        Transaction(fragmented)
        .append(BODIES, fragmented.read(BODIES).coalesce(1))
        .publish()
    )
    compacted = upkeep.compact_table(store, BODIES, small_only=True)
    before_df = store.read(BODIES)
    after_df = compacted.read(BODIES)
    assert values(after_df) == values(before_df)
    assert len(after_df.inputFiles()) == 2
    assert len(set(after_df.inputFiles()) & set(before_df.inputFiles())) == 1


def test_archiving_recovers_from_failure_and_is_reversible(spark, odd, tmp_path):
    root = create_scratch_store(spark, odd, RUN_STORE_TABLES)
    archive_path = str(tmp_path / "cold")
    original = open_store(spark, root)
    with fail_publish_after(0), pytest.raises(DrillStop):
        upkeep.archive_settled(spark, root, archive_path, NOW)
    assert values(upkeep.archive_settled(spark, root, archive_path, NOW)) == [
        (12, 2, 3),
        (17, 0, 0),
    ]
    assert values(upkeep.archive_settled(spark, root, archive_path, NOW)) == [
        (12, 0, 0),
        (17, 0, 0),
    ]
    store = open_store(spark, root)
    for live, archived in ((SNAPSHOTS, ARCHIVED_SNAPSHOTS), (BODIES, ARCHIVED_BODIES)):
        assert values(store.read(live).union(store.read(archived))) == values(
            original.read(live)
        )
        assert all("/cold/" in path for path in store.read(archived).inputFiles())

    # An archived run has no live snapshots and looks incomplete, but export must not reprocess it.
    export_runs(spark, root, str(tmp_path / "review"), NOW)
    assert values(read_table(spark, root, LEDGER, run=12), "status_exportacao") == [
        ("SUCESSO",)
    ]

    upkeep.restore_archived(spark, root, spark.range(20).toDF(RUN))
    restored = open_store(spark, root)
    assert values(restored.read(BODIES)) == values(original.read(BODIES))
    assert restored.read(ARCHIVED_BODIES).isEmpty()


def test_backfill_is_idempotent_and_preserves_other_columns(spark, odd):
    root = create_scratch_store(spark, odd, REVIEW_STORE_TABLES)
    first_result = values(upkeep.backfill_physics(spark, root))
    assert values(upkeep.backfill_physics(spark, root)) == first_result
    before_df, after_df = (
        read_table(spark, source, FINAL_BODIES) for source in (odd, root)
    )
    assert values(after_df, *FINAL_BODIES.columns[:-2]) == values(
        before_df, *FINAL_BODIES.columns[:-2]
    )


def test_delete_is_idempotent(spark, odd):
    root = create_scratch_store(spark, odd, RUN_STORE_TABLES)
    results = [
        cascades.delete_requested(spark, f"{odd}/pedidos.parquet", root)
        for _ in range(2)
    ]
    assert [
        sum(row.rows_deleted for row in counts_df.collect()) for counts_df in results
    ] == [13, 0]


def test_deletes_cascade_from_any_table(spark, odd, tmp_path):
    root = create_scratch_store(spark, odd, (*RUN_STORE_TABLES, *REVIEW_STORE_TABLES))
    upkeep.archive_settled(spark, root, str(tmp_path), NOW)
    keys_df = spark.createDataFrame([(16, 0), (2, 77), (12, 77)], SNAPSHOTS.schema)
    store = cascades.delete_cascading(open_store(spark, root), SNAPSHOTS, keys_df)
    assert {
        iteration
        for run_id, iteration in values(store.read(BODIES), *SNAPSHOT)
        if run_id == 16
    } == {10, 20}
    store = cascades.delete_cascading(store, REVIEWED_RUNS, keys_df)
    assert all(
        (2,) not in values(store.read(table), RUN) for table in REVIEW_DATA_TABLES
    )
    assert (2,) in values(store.read(RUNS), RUN)
    assert (
        cascades.delete_cascading(store, RUNS, keys_df).read(ARCHIVED_BODIES).isEmpty()
    )


def test_rejected_renumberings_are_stored_with_reason(spark, odd):
    root = create_scratch_store(spark, odd, RUN_STORE_TABLES)
    cascades.renumber_requested(spark, f"{odd}/pedidos.parquet", root)
    assert values(open_store(spark, root).read(cascades.REFUSED_RENUMBERINGS)) == [
        (None, 500, "NULL_VALUE"),
        (1, 51, "SEVERAL_NEW_NUMBERS"),
        (1, 52, "SEVERAL_NEW_NUMBERS"),
        (2, 53, "NUMBER_SHARED"),
        (3, 53, "NUMBER_SHARED"),
        (4, 998, "NUMBER_TAKEN"),
        (5, None, "NULL_VALUE"),
        (12, 55, "NUMBER_SHARED"),
        (13, 13, "NUMBER_TAKEN"),
        (777, 55, "UNKNOWN_RUN"),
    ]
    before_df, after_df = (
        read_table(spark, source, BODIES).drop(RUN) for source in (odd, root)
    )
    assert values(after_df) == values(before_df)


def test_renumbering_reviewed_run_cascades_to_ratings(spark, odd):
    root = create_scratch_store(spark, odd, REVIEW_STORE_TABLES)
    mapping_df = spark.createDataFrame([(1, 71)], [RUN, cascades.NEW_NUMBER])
    cascades.renumber_cascading(open_store(spark, root), REVIEWED_RUNS, mapping_df)
    assert [
        read_table(spark, root, RATINGS, run=run_id).count() for run_id in (1, 71)
    ] == [0, 2]
