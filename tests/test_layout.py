import re
from itertools import pairwise

import pytest

from orrery.model import BODIES, LOAD_RECORDS, RUN, RUN_STORE_TABLES, RUNS, SNAPSHOTS
from orrery.plans import cascades, store_drills, store_drills_sql, upkeep
from orrery.plans.arranging import lay_out
from orrery.plans.export_dry_runs import DrillStop
from orrery.plans.loading import load_calls
from orrery.reports import snapshots
from orrery.sources.layout import HIGHEST_KEY, LOWEST_KEY
from orrery.sources.store import open_store, create_scratch_store
from orrery.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    body,
    call,
    request,
    run,
    snapshot,
    fail_publish_after,
    system,
    values,
)

RUN_NUMBERS = [-11, -1, 0, 9, 10, 25, 31, 47]


@pytest.fixture
def inputs(tables) -> str:
    return tables(
        simulacao=[*map(run, RUN_NUMBERS)],
        resultados=[snapshot(run_number, 0) for run_number in RUN_NUMBERS],
        corpos=[
            state
            for run_number in RUN_NUMBERS
            for iteration in (0, 99)
            for state in system(run_number, iteration, 2)
        ],
    )


def load_all_runs(spark, root: str, iteration: int) -> None:
    row_builders = [("RESULTADO", snapshot), ("CORPO", body)]
    records = [
        (kind, build_row(run_number, iteration))
        for run_number in RUN_NUMBERS
        for kind, build_row in row_builders
    ]
    load_records = [
        call(100 * iteration + index, *record) for index, record in enumerate(records)
    ]
    load_calls(
        spark.createDataFrame(load_records, LOAD_RECORDS.schema).coalesce(1), root
    )


def get_scanned_partitions(df) -> set[int]:
    return {
        int(n)
        for path in df.inputFiles()
        for n in re.findall(r"run_range=(-?\d+)", path)
    }


def assert_partitioned_by_run_range(store) -> None:
    for table in (SNAPSHOTS, BODIES):
        run_files = (
            store.read(table, archived=True)
            .select(RUN, "_metadata.file_path")
            .collect()
        )
        assert run_files and all(
            f"/run_range={run_number // 10}/" in path for run_number, path in run_files
        )


@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
def test_range_partitioning_preserves_all_rows_across_loads(spark, request, data):
    folder = request.getfixturevalue(data)
    result_df = store_drills.partition_run_store(spark, folder)
    counts_df = result_df.drop("range_first", "range_last")
    assert_matches_sql(counts_df, folder, store_drills_sql.ROWS_PER_RUN_AFTER_LOADS)
    run_bounds = values(result_df, "range_first", RUN, "range_last")
    assert all(first <= run_number <= last for first, run_number, last in run_bounds)
    ranges = sorted({(first, last) for first, _, last in run_bounds})
    assert all(lower[1] < higher[0] for lower, higher in pairwise(ranges))
    assert data == "empty" or len(ranges) > 3


def test_partition_bounds_are_clamped_to_key_limits(spark, tables):
    folder = tables(resultados=[snapshot(LOWEST_KEY, 0), snapshot(HIGHEST_KEY, 0)])
    result_df = store_drills.partition_run_store(spark, folder, runs_per_range=10)
    expected = [(LOWEST_KEY, LOWEST_KEY + 7), (HIGHEST_KEY - 7, HIGHEST_KEY)]
    assert values(result_df, "range_first", "range_last") == expected


def test_layout_change_is_atomic_and_preserved_by_later_jobs(spark, inputs, tmp_path):
    root = create_scratch_store(spark, inputs, RUN_STORE_TABLES)
    before = open_store(spark, root)
    with fail_publish_after(0), pytest.raises(DrillStop):
        lay_out(spark, root, 10)
    assert open_store(spark, root) == before
    for _ in range(2):
        lay_out(spark, root, 10)
    partitioned_store = open_store(spark, root)
    assert partitioned_store.version == 2 and values(
        partitioned_store.read(BODIES)
    ) == values(before.read(BODIES))
    run_mapping_df = spark.createDataFrame([(9, 77)], [RUN, cascades.NEW_NUMBER])
    cascades.renumber_cascading(partitioned_store, RUNS, run_mapping_df)
    store = upkeep.compact_table(open_store(spark, root), BODIES, small_only=True)
    assert_partitioned_by_run_range(store)
    assert [
        read_table(spark, root, BODIES, run_number).count() for run_number in (9, 77)
    ] == [0, 4]
