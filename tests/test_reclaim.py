from datetime import timedelta
from pathlib import Path
from unittest import mock

import pytest

from orrery.functions.clock import wall_clock
from orrery.model import RUN, SNAPSHOTS
from orrery.operators.files import rewrite_touched
from orrery.operators.lookup import Lookup
from orrery.plans import store_drills, store_drills_sql
from orrery.plans.reclaim import clean_up
from orrery.plans.upkeep import compact_table
from orrery.sources import folders
from orrery.sources.store import Transaction, PublishConflict, open_store
from tests.support import NOW, ago, assert_matches_sql, snapshot, values, write_rows

DAY_LATER = NOW + timedelta(hours=24)
AFTER_RETENTION = DAY_LATER + timedelta(seconds=1)


def make_snapshots_df(spark, first: int, num_files: int = 1):
    return spark.range(first, first + num_files, 1, num_files).selectExpr(
        f"id {RUN}", "0 num_iteracao"
    )


def list_data_files(directory) -> set[str]:
    return {
        f"file:{path}"
        for path in Path(str(directory).removeprefix("file:")).rglob("*.parquet")
    }


def outcomes(report_df) -> list[str]:
    return [outcome for (outcome,) in values(report_df, "outcome")]


@pytest.fixture
def first(spark, tmp_path):
    empty_store = open_store(spark, tmp_path / "a store é")
    return (
        Transaction(empty_store, now=ago(days=9))
        .append(SNAPSHOTS, make_snapshots_df(spark, 1, 3))
        .publish()
    )


@pytest.fixture
def second(spark, first):
    return (
        Transaction(first, now=NOW)
        .replace(SNAPSHOTS, make_snapshots_df(spark, 7))
        .publish()
    )


@pytest.mark.parametrize("data", ["sample", "empty"])
def test_cleanup_reclaims_space_after_purge(spark, request, data):
    data_dir = request.getfixturevalue(data)
    report_df = store_drills.reclaim_purged_space(spark, data_dir)
    row_counts_df = report_df.drop("bytes_before", "bytes_after")
    assert_matches_sql(row_counts_df, data_dir, store_drills_sql.ROWS_AROUND_A_CLEAN_UP)
    assert report_df.filter("bytes_after < bytes_before").count() == 5


def test_files_are_deleted_only_after_retention_period(spark, first, second):
    assert outcomes(clean_up(spark, first.root, DAY_LATER)) == ["WAITING"] * 3
    assert values(first.read(SNAPSHOTS), RUN) == [(1,), (2,), (3,)]
    report_df = clean_up(spark, first.root, AFTER_RETENTION)
    assert values(report_df, "unused_since", "outcome") == [(NOW, "DELETED")] * 3
    assert (
        open_store(spark, first.root) == second
        and len(list_data_files(first.root)) == 1
    )
    assert len(folders.matches(spark, f"{first.root}/*/*")) == 2
    assert outcomes(clean_up(spark, first.root, AFTER_RETENTION)) == []
    assert values(second.read(SNAPSHOTS), RUN) == [(7,)]


def test_cleanup_deletes_only_unreferenced_files_in_a_directory(spark, first):
    delete_keys = Lookup(make_snapshots_df(spark, 2).select(RUN), [RUN])
    txn = Transaction(first, now=NOW)
    rewrite_touched(txn, SNAPSHOTS, delete_keys, delete_keys.others)
    updated_store = txn.publish()
    clean_up(spark, first.root, AFTER_RETENTION)
    assert len(list_data_files(first.root)) == 2 and values(
        updated_store.read(SNAPSHOTS), RUN
    ) == [(1,), (3,)]


def test_cleanup_deletes_files_orphaned_by_compaction_and_interrupted_jobs(
    spark, first
):
    compacted_store = compact_table(first, SNAPSHOTS)
    uncommitted_txn = (
        Transaction(compacted_store)
        .append(SNAPSHOTS, make_snapshots_df(spark, 9))
        .write()
    )
    assert outcomes(clean_up(spark, first.root, wall_clock())) == ["WAITING"] * 4
    assert (
        outcomes(clean_up(spark, first.root, wall_clock() + timedelta(2)))
        == ["DELETED"] * 4
    )
    with pytest.raises(PublishConflict):
        uncommitted_txn.publish()
    assert values(open_store(spark, first.root).read(SNAPSHOTS), RUN) == [
        (1,),
        (2,),
        (3,),
    ]


def test_publish_from_expired_version_raises_conflict(spark, first, second):
    Transaction(second, now=NOW).publish()
    clean_up(spark, first.root, AFTER_RETENTION)
    with pytest.raises(PublishConflict):
        Transaction(first).publish()


def test_files_from_other_processes_are_reported_but_not_deleted(
    spark, first, second, monkeypatch
):
    monkeypatch.setattr(folders, "_made", set())
    orphan_dir = Path(
        first.root.removeprefix("file:"), "corpos/0000000002-0123456789ab/_temporary"
    )
    write_rows(orphan_dir / "0" / "part.parquet", SNAPSHOTS, [snapshot(1, 1)])
    files_before = list_data_files(first.root)
    report_df = clean_up(spark, first.root, AFTER_RETENTION)
    assert outcomes(report_df) == ["DUE"] * 4 and (f"file:{orphan_dir}",) in values(
        report_df, "path"
    )
    assert (
        list_data_files(first.root) == files_before
        and open_store(spark, first.root) == second
    )


def test_cleanup_ignores_files_outside_store_managed_directories(
    spark, first, tmp_path
):
    user_file = Path(
        first.root.removeprefix("file:"), "resultados", "notes", "mine.parquet"
    )
    unmanaged_files = [
        write_rows(path, SNAPSHOTS, [])
        for path in (tmp_path / "input.parquet", user_file)
    ]
    txn = Transaction(first, now=NOW).keep_only(
        SNAPSHOTS, [f"file:{path}" for path in unmanaged_files]
    )
    updated_store = txn.append(
        SNAPSHOTS, make_snapshots_df(spark, 5), f"{tmp_path}/cold"
    ).publish()
    Transaction(updated_store, now=NOW).keep_only(SNAPSHOTS, []).publish()
    assert outcomes(clean_up(spark, first.root, AFTER_RETENTION)) == ["DELETED"] * 3
    assert len(list_data_files(tmp_path)) == 3
    with pytest.raises(ValueError, match="needs a store"):
        clean_up(spark, str(tmp_path), AFTER_RETENTION)


def test_interrupted_cleanup_completes_on_retry(spark, first, second):
    third = (
        Transaction(second, now=NOW)
        .replace(SNAPSHOTS, make_snapshots_df(spark, 8))
        .publish()
    )
    original_remove = folders.remove_if_own

    def remove_first_version_only(session, path: str) -> bool:
        assert "0000000001-" in path, "stopped on purpose"
        return original_remove(session, path)

    with mock.patch.object(folders, "remove_if_own", remove_first_version_only):
        with pytest.raises(AssertionError, match="on purpose"):
            clean_up(spark, first.root, AFTER_RETENTION)
    assert open_store(spark, first.root) == third and third.read(SNAPSHOTS).count() == 1
    assert outcomes(clean_up(spark, first.root, AFTER_RETENTION)) == ["DELETED"]
