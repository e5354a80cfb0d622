"""Check that the rows sorted per task stay bounded regardless of the table's compression ratio."""

import pytest

from orrery.model import BODIES, FINAL_BODIES, RUN_STORE_TABLES
from orrery.operators import files
from orrery.plans import arranging, purge, upkeep
from orrery.sources.store import Transaction, open_store, create_scratch_store
from orrery.sources.tables import read_table
from tests.support import ago, body, reviewed, values

# 2,000 bodies yield five partitions. Range boundaries are approximate, so allow for some skew.
MAX_ROWS_PER_FILE = 600


@pytest.fixture
def inputs(tables, monkeypatch) -> str:
    monkeypatch.setattr(files, "SORT_BYTES", 40_000, raising=False)
    monkeypatch.setattr(files, "SMALL_FILE_BYTES", 100)
    bodies = [body(index % 100, 0) for index in range(2000)]
    return tables(
        corpos=bodies,
        corpos_finais=bodies,
        simulacoes_avaliadas=[reviewed(0, ago(days=30))],
    )


def rows_per_file(store, table) -> list[int]:
    return [
        count
        for _, count in store.read(table)
        .groupBy("_metadata.file_path")
        .count()
        .collect()
    ]


def test_compaction_splits_sort_but_always_reduces_file_count(spark, inputs, tmp_path):
    bodies_df = read_table(spark, inputs, BODIES)
    row_counts = {}
    for file_count in (12, 3):
        transaction = Transaction(open_store(spark, tmp_path / str(file_count)))
        store = transaction.append(BODIES, bodies_df.repartition(file_count)).publish()
        compacted_store = upkeep.compact_table(store, BODIES)
        assert values(compacted_store.read(BODIES)) == values(bodies_df)
        row_counts[file_count] = rows_per_file(compacted_store, BODIES)
    assert len(row_counts[12]) == 5 and max(row_counts[12]) <= MAX_ROWS_PER_FILE
    assert len(row_counts[3]) == 2


def test_large_run_range_is_sorted_across_multiple_tasks(spark, inputs):
    root = create_scratch_store(spark, inputs, RUN_STORE_TABLES)
    arranging.lay_out(spark, root, runs_per_range=1000)
    row_counts = rows_per_file(open_store(spark, root), BODIES)
    assert sum(row_counts) == 2000 and max(row_counts) <= MAX_ROWS_PER_FILE
