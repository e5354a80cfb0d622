"""Dry runs of the export jobs, previewing their effect on the tables in a folder."""

from __future__ import annotations

import itertools
from collections.abc import Callable
from contextlib import suppress
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from orrery.functions.clock import DEFAULT_NOW
from orrery.model import (
    BODIES,
    EXPORT_HISTORY,
    FINAL_BODIES,
    FINAL_RESULTS,
    LEDGER,
    REQUESTS,
    REVIEWED_RUNS,
    RUN,
    RUN_SUMMARY,
    RUNS,
    SNAPSHOTS,
    SUCCESS,
    Table,
)
from orrery.operators.changes import union_all
from orrery.operators.groups import rows_per_key
from orrery.operators.lookup import Lookup
from orrery.operators.states import compute_final_stats, get_final_snapshot_keys
from orrery.plans import export
from orrery.plans.export_rules import (
    STANDARD_POLICY,
    WRITE_FAILED,
    decide_outcomes,
    build_reply,
)
from orrery.sources.folders import create_text, create_scratch_folder
from orrery.sources.layout import Layout, KeyRanges, write_parquet
from orrery.sources.store import Transaction, Store, open_store, create_scratch_stores
from orrery.sources.tables import Source, has_summary, read_tables

EXPORT_REQUEST = "EXPORTAR"

_STANDING = [
    RUN,
    "outcome",
    "status_exportacao",
    "data_ultima_tentativa",
    "num_tentativas",
    "qtd_corpos_finais",
    "mensagem_erro",
]
_STRICT_STANDING = [*_STANDING, "data_primeira_exportacao"]


def export_decision(spark: SparkSession, source: Source) -> DataFrame:
    """Return the expected outcome and reply message for each run with an export request."""
    stats_tables = [RUN_SUMMARY] if has_summary(spark, source) else [SNAPSHOTS, BODIES]
    tables = read_tables(
        spark, source, REQUESTS, RUNS, LEDGER, *stats_tables, archived=True
    )
    requests, runs, ledger, *final_stats = tables
    export_requests = requests.filter(col("operacao") == EXPORT_REQUEST)
    requested = Lookup(export_requests.select(RUN).distinct(), [RUN])
    if BODIES in stats_tables:
        snapshots, bodies = final_stats
        final_stats = compute_final_stats(
            get_final_snapshot_keys(snapshots, requested), bodies
        )
    return decide_outcomes(
        runs, final_stats, ledger, STANDARD_POLICY, requested
    ).select(
        RUN,
        "outcome",
        "ultima_iteracao",
        "qtd_corpos_finais",
        build_reply().alias("resultado"),
    )


def _run_export_steps(
    spark: SparkSession,
    folder: str,
    now: datetime,
    *steps: Callable[[export.ExportPlan, Transaction], None],
) -> Store:
    """Apply the given export steps to all runs, and return the resulting scratch review store."""
    source, review = (
        open_store(spark, root) for root in create_scratch_stores(spark, folder)
    )
    review_txn = Transaction(review)
    plan = export.plan_export(source, now)
    for step in steps:
        step(plan, review_txn)
    return review_txn.publish()


def export_final_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Return review store bodies after an export; new rows include energy and angular momentum."""
    bodies = _run_export_steps(spark, folder, DEFAULT_NOW, export.copy_bodies).read(
        FINAL_BODIES
    )
    return bodies.select(RUN, *bodies.drop(RUN).columns)


def export_headers(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return the review store's runs with their final results after an export."""
    review = _run_export_steps(
        spark, folder, now, export.copy_headers, export.copy_results
    )
    return review.read(REVIEWED_RUNS).join(review.read(FINAL_RESULTS), RUN, "left")


def export_history(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return the review store's audit events after an export."""
    return _run_export_steps(spark, folder, now, export.record_history).read(
        EXPORT_HISTORY
    )


def _run_job_with_ledger(
    spark: SparkSession,
    folder: str,
    job: Callable[..., DataFrame],
    now: datetime,
    strict: bool,
) -> tuple[DataFrame, DataFrame]:
    """Run an export job on scratch stores, and return its outcomes and the resulting ledger."""
    run_store, review_store = create_scratch_stores(spark, folder)
    outcomes = job(spark, run_store, review_store, now, strict=strict)
    return outcomes.drop("qtd_corpos_finais"), open_store(spark, run_store).read(LEDGER)


def export_simulations(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return the full ledger after exporting all runs, with each run's outcome."""
    outcomes, ledger = _run_job_with_ledger(
        spark, folder, export.export_runs, now, strict=False
    )
    return ledger.join(outcomes, RUN, "left").select(_STANDING)


def export_simulations_strict(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return each run's outcome under the strict policy, with its ledger row if it has one."""
    outcomes, ledger = _run_job_with_ledger(
        spark, folder, export.export_runs, now, strict=True
    )
    return outcomes.join(ledger, RUN, "left").select(_STRICT_STANDING)


def retry_failed_exports(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return the ledger rows of previously failed exports after one retry."""
    outcomes, ledger = _run_job_with_ledger(
        spark, folder, export.retry_failed, now, strict=False
    )
    return outcomes.join(ledger, RUN).select(_STANDING)


def retry_failed_exports_backoff(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return the ledger rows of failed exports that were due for retry, after one strict retry."""
    outcomes, ledger = _run_job_with_ledger(
        spark, folder, export.retry_failed, now, strict=True
    )
    return outcomes.join(ledger, RUN).select(_STRICT_STANDING)


def export_on_new_simulations(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return each unregistered run with its predecessor and that predecessor's export outcome."""
    new_runs, ledger = _run_job_with_ledger(
        spark, folder, export.export_predecessors, now, strict=False
    )
    return new_runs.join(
        ledger.withColumnRenamed(RUN, "previous_run"), "previous_run", "left"
    ).select(RUN, "previous_run", "outcome", "status_exportacao", "num_tentativas")


def export_on_new_simulations_strict(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return the outcome and ledger row of each new run's predecessor after a strict export."""
    new_runs, ledger = _run_job_with_ledger(
        spark, folder, export.export_predecessors, now, strict=True
    )
    predecessors = new_runs.select(col("previous_run").alias(RUN), "outcome")
    return predecessors.join(ledger, RUN).drop("data_ultima_tentativa", "mensagem_erro")


class DrillStop(RuntimeError):
    """An injected failure that interrupts a job during a recovery drill."""


def make_writer_failing_after(max_writes: int) -> Callable[..., KeyRanges]:
    """Return a table writer that raises :class:`DrillStop` after ``max_writes`` table writes."""
    write_counter = itertools.count()

    def write(table: Table, df: DataFrame, path: str, layout: Layout) -> KeyRanges:
        if next(write_counter) >= max_writes:
            raise DrillStop(f"stopped before writing {table.name}")
        return write_parquet(table, df, path, layout)

    return write


def make_writer_failing_on(
    spark: SparkSession, broken: Table
) -> Callable[..., KeyRanges]:
    """Return a writer that forces a storage failure on one table by using a file as a directory."""
    blocking_file = f"{create_scratch_folder(spark)}/obstacle"
    create_text(spark, blocking_file, "")

    def write(table: Table, df: DataFrame, path: str, layout: Layout) -> KeyRanges:
        return write_parquet(
            table, df, f"{blocking_file}/rows" if table == broken else path, layout
        )

    return write


def export_restart(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return the row counts visible to readers after a crashed, restarted and repeated export.

    The first export fails after writing two tables. Later exports get only the store paths.
    """
    run_store, review_store = create_scratch_stores(spark, folder)

    def count_visible_rows(phase: str) -> DataFrame:
        review = open_store(spark, review_store)
        return union_all(
            review.read(table).select(
                lit(phase).alias("phase"),
                lit(table.name).alias("table_name"),
                count("*").alias("row_count"),
            )
            for table in (REVIEWED_RUNS, FINAL_RESULTS, FINAL_BODIES, EXPORT_HISTORY)
        )

    with suppress(DrillStop):
        stores = export.open_for_export(spark, run_store, review_store)
        export.write_export(
            export.plan_export(stores[0], now),
            *stores,
            writer=make_writer_failing_after(2),
        )
    phase_counts = [count_visible_rows("stopped")]
    for phase in ("restarted", "repeated"):
        export.export_runs(spark, run_store, review_store, now)
        phase_counts.append(count_visible_rows(phase))
    return union_all(phase_counts)


def with_export_state(runs: DataFrame, run_store: str, review_store: str) -> DataFrame:
    """Add each run's ledger row, review status, and counts of copied bodies and history rows."""
    source, review = (
        open_store(runs.sparkSession, root) for root in (run_store, review_store)
    )
    tables_to_count = {"copied_bodies": FINAL_BODIES, "history_rows": EXPORT_HISTORY}
    review_dfs = {name: review.read(table) for name, table in tables_to_count.items()}
    return (
        runs.join(source.read(LEDGER), RUN, "left")
        .join(review.read(REVIEWED_RUNS).select(RUN, "status_avaliacao"), RUN, "left")
        .join(rows_per_key(review_dfs, RUN), RUN, "left")
        .fillna(0, list(review_dfs))
    )


def recover_export_outage(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Simulate a review store outage, and return the affected runs before and after a retry.

    All runs not yet marked successful are exported while writes to the final results table fail.
    The standard retry runs an hour later.
    """
    stores = create_scratch_stores(spark, folder)
    source, review = export.open_for_export(spark, *stores)
    successful_runs = source.read(LEDGER).filter(col("status_exportacao") == SUCCESS)
    remaining_runs = source.read(RUNS).join(successful_runs, RUN, "left_anti")
    plan = export.plan_export(source, now, runs=remaining_runs)
    writer = make_writer_failing_on(spark, FINAL_RESULTS)
    outcomes = export.write_export(plan, source, review, writer=writer).outcomes
    affected_runs = outcomes.filter(col("outcome") == WRITE_FAILED).select(RUN)

    def read_export_state(phase: str) -> DataFrame:
        state = with_export_state(affected_runs, *stores).withColumn(
            "phase", lit(phase)
        )
        return state.select(
            "phase", RUN, *_STANDING[2:5], "copied_bodies", "history_rows"
        )

    outage_state = read_export_state("outage")
    export.retry_failed(spark, *stores, now + timedelta(hours=1))
    return outage_state.union(read_export_state("recovered"))
