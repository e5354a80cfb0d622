"""Maintain a summary table in the run store with each run's last iteration and final body count.

A job that changes runs, snapshots or bodies recomputes the summary rows of the affected runs and
commits them in the same version, so the summary is never stale and reruns do not double count.
Both archived and live rows are included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit

from orrery.model import BODIES, ITERATION, RUN, RUN_SUMMARY, RUNS, SNAPSHOT, SNAPSHOTS
from orrery.operators.files import replace_in_touched_files
from orrery.operators.groups import full_outer_join_by_key
from orrery.operators.lookup import Lookup
from orrery.operators.states import FINAL_COUNTS, compute_final_stats
from orrery.sources.store import Transaction, Store


def compute_run_summary(store: Store, runs: Lookup | None = None) -> DataFrame:
    """Compute the summary of the given runs (all by default) from their snapshots and bodies."""
    tables = store.frames(
        (RUNS, SNAPSHOTS, BODIES), archived=True, within=runs and runs.may_hold
    )
    run_headers, snapshots, bodies = tables.values()
    snapshot_stats = snapshots.groupBy(RUN).agg(
        count_distinct(ITERATION).alias("snapshots"), F.max(ITERATION).alias(ITERATION)
    )
    known_runs = run_headers.select(RUN, lit(True).alias("known"))
    if runs is not None:
        known_runs = runs.matching(known_runs)
        snapshot_stats = runs.matching(snapshot_stats)
    joined_df = full_outer_join_by_key(
        [known_runs, *compute_final_stats(Lookup(snapshot_stats, SNAPSHOT), bodies)],
        RUN,
    )
    return (
        joined_df.filter("known")
        .fillna(0, ["snapshots", *FINAL_COUNTS])
        .select(RUN_SUMMARY.columns)
    )


def add_summary(txn: Transaction) -> Transaction:
    """Rebuild the summary of all runs within a transaction, including its pending changes."""
    txn.summary_is_current = True
    return txn.replace(RUN_SUMMARY, compute_run_summary(txn.write().preview()))


def refresh_run_summary(txn: Transaction, runs: DataFrame) -> Transaction:
    """Recompute the summary rows of the given runs, if the store has a summary."""
    if txn.store.has_summary:
        affected_runs = Lookup(runs.select(RUN).distinct(), [RUN])
        if affected_runs.size:
            replace_in_touched_files(
                txn,
                RUN_SUMMARY,
                affected_runs,
                compute_run_summary(txn.write().preview(), affected_runs),
            )
        txn.summary_is_current = True
    return txn
