"""Change a run store's physical layout or add its summary table, without modifying any rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from orrery.model import BODIES, RUN, RUN_SUMMARY, SNAPSHOTS, Table
from orrery.operators.files import (
    repartition_by_layout,
    estimate_file_count,
    estimate_sorted_file_count,
)
from orrery.operators.summary import add_summary
from orrery.session import run_concurrently
from orrery.sources.layout import Layout
from orrery.sources.store import Transaction, Store, get_table_layout, open_store

FILES_PER_RANGE = 16
MIN_RANGES = 8


def summarise(spark: SparkSession, run_store: str) -> DataFrame:
    """Backfill and return the summary of each run's final state, for a run store without one."""
    return (
        add_summary(Transaction(open_store(spark, run_store)))
        .publish()
        .read(RUN_SUMMARY)
    )


def lay_out(
    spark: SparkSession, run_store: str, runs_per_range: int = 0, buckets: int = 0
) -> None:
    """Rewrite the snapshots and bodies with range partitioning by run, bucketing, both or neither.

    Both tables are committed in one version, and later jobs preserve the layout. This is a no-op
    if the store already has the requested layout. See ``sources.layout`` for the trade-offs.
    """
    store = open_store(spark, run_store)
    layout = Layout(runs_per_range, buckets)
    transaction = Transaction(store, layout.as_marks(), summary_is_current=True)

    def rewrite_table(table: Table) -> None:
        df = store.read(table)
        if not buckets:
            df = repartition_by_layout(
                df,
                table,
                estimate_sorted_file_count(spark, table, store.locations(table)),
            )
        transaction.replace(table, df)

    if layout != get_table_layout(store.marks, BODIES):
        run_concurrently(
            spark, [partial(rewrite_table, table) for table in (SNAPSHOTS, BODIES)]
        )
        transaction.publish()


def choose_range_size(store: Store) -> int:
    """Return the smallest power-of-two ``runs_per_range`` that stays within the partition limit.

    The limit targets ``FILES_PER_RANGE`` full files per partition and is at least ``MIN_RANGES``.
    """
    max_ranges = max(
        MIN_RANGES,
        estimate_file_count(store.spark, store.locations(BODIES)) // FILES_PER_RANGE,
    )
    runs = store.read(SNAPSHOTS).select(RUN).distinct()
    rejected_sizes = (
        runs.selectExpr(RUN, "explode(sequence(0, 61)) AS bits")
        .groupBy("bits")
        .agg(expr(f"count(DISTINCT shiftright({RUN}, bits)) AS ranges"))
        .filter(col("ranges") > max_ranges)
    )
    return 1 << rejected_sizes.count()
