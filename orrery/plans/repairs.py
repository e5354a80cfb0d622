"""Manual corrections: conditional updates and deletes, re-exports, and constraint repair."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from orrery.functions.clock import DEFAULT_NOW
from orrery.functions.rules import (
    violates_any_check,
    check_violation_conditions,
    field_violation_conditions,
)
from orrery.model import (
    ARCHIVE_TABLES,
    FAILURE,
    LEDGER,
    REQUESTS,
    REVIEW_DATA_TABLES,
    REVIEW_STORE_TABLES,
    RUN,
    RUN_STORE_TABLES,
    SUMMARY_SOURCE_TABLES,
    Table,
)
from orrery.operators.changes import union_all, update_where
from orrery.operators.constraints import find_orphans, find_violations
from orrery.operators.files import rewrite_touched
from orrery.operators.lookup import Lookup
from orrery.operators.summary import refresh_run_summary
from orrery.plans.cascades import delete_cascading
from orrery.plans.export import open_for_export, plan_export, retry_failed, write_export
from orrery.plans.export_dry_runs import EXPORT_REQUEST, with_export_state
from orrery.plans.export_rules import STANDARD_POLICY
from orrery.plans.ids import retire_ids
from orrery.plans.receipts import REASON
from orrery.reports.audits import OUTDATED_COPY, reconcile_stores
from orrery.session import run_concurrently
from orrery.sources.folders import checkpointed
from orrery.sources.store import Transaction, Store, create_scratch_stores
from orrery.sources.tables import read_table

# Ledger consumers expect this exact text for a forced failure.
RESET_NOTE = "Erro simulado para teste"

REPAIR_QUARANTINES = {
    table: Table(
        f"repair_quarantine_{table.name}", (*table.fields, REASON), key=table.key
    )
    for table in (*RUN_STORE_TABLES, *ARCHIVE_TABLES, *REVIEW_DATA_TABLES)
}


class UpdateRejectedError(ValueError):
    """Raised when an update would modify a key or violate a constraint."""


def update_rows(
    store: Store, table: Table, condition: Column, assignments: Mapping[str, Column]
) -> Store:
    """Update the rows that match a condition, rewriting only the files that contain them.

    For example, resetting a run's ledger status to ``FALHA`` makes the next retry export it.
    """
    key_columns = {*table.key, *(table.parent.key if table.parent else ())}
    if invalid_columns := set(assignments) - (set(table.columns) - key_columns):
        raise UpdateRejectedError(
            f"cannot assign {', '.join(sorted(invalid_columns))} in {table.name}"
        )
    matched = store.read(table).filter(condition)
    rules = [
        *field_violation_conditions(table.fields),
        *check_violation_conditions(table),
    ]
    updated = matched.withColumns(dict(assignments)).selectExpr(table.casts)
    if violation := find_violations(updated, rules).first():
        raise UpdateRejectedError(f"{violation.fault} in {violation}")
    leading_key = table.layout[:1]
    affected_keys = Lookup(matched.select(leading_key).distinct(), leading_key)
    change = Transaction(store)
    apply_update = partial(update_where, condition=condition, assignments=assignments)
    rewrite_touched(change, table, affected_keys, apply_update)
    if table in SUMMARY_SOURCE_TABLES:
        refresh_run_summary(change, affected_keys.rows)
    return change.publish() if affected_keys.size else store


def delete_rows(store: Store, table: Table, condition: Column) -> Store:
    """Delete the rows that match a condition, cascading to their child rows."""
    return delete_cascading(store, table, store.read(table).filter(condition))


def refresh_copies(
    spark: SparkSession, run_store: str, review_store: str, now: datetime
) -> DataFrame:
    """Re-export each reviewed run whose copy is incomplete, stale or has mismatched bodies.

    A standard export skips a run once the ledger shows success, so later snapshots would never
    reach the review store. Returns each run with its ``finding`` and ``outcome``.
    """
    source, review = open_for_export(spark, run_store, review_store)
    tables = source.frames(RUN_STORE_TABLES, archived=True) | review.frames(
        REVIEW_STORE_TABLES
    )
    findings = reconcile_stores(spark, tables)
    outdated = checkpointed(findings.filter(col("finding").isin(*OUTDATED_COPY)))
    plan = plan_export(
        source, now, replace(STANDARD_POLICY, skips_done=False), outdated
    )
    plan = write_export(plan, source, review)
    return outdated.select(RUN, "finding").join(plan.outcomes.drop("resultado"), RUN)


def reset_and_retry(
    spark: SparkSession,
    run_store: str,
    review_store: str,
    now: datetime,
    runs: DataFrame,
    note: str = RESET_NOTE,
) -> DataFrame:
    """Mark the given runs as failed in the ledger, regardless of status, and retry all failures.

    A re-exported run keeps its review. Returns each retried run with its status before the reset,
    its outcome, and its resulting state in both stores.
    """
    source, _ = open_for_export(spark, run_store, review_store)
    target_runs = Lookup(runs.select(RUN).distinct(), [RUN])
    assignments = {"status_exportacao": lit(FAILURE), "mensagem_erro": lit(note)}

    def mark_failed(ledger: DataFrame) -> DataFrame:
        return update_where(
            target_runs.flag(ledger, "named"), col("named"), assignments
        )

    change = Transaction(source, now=now)
    rewrite_touched(change, LEDGER, target_runs, mark_failed)
    change.publish()
    outcomes = retry_failed(spark, run_store, review_store, now).select(RUN, "outcome")
    previous_statuses = source.read(LEDGER).select(
        RUN, col("status_exportacao").alias("previous_status")
    )
    retried = previous_statuses.join(outcomes, RUN)
    state_columns = ("status_exportacao", "num_tentativas", "status_avaliacao")
    export_state = with_export_state(retried, run_store, review_store)
    return export_state.select(
        *retried.columns, *state_columns, "copied_bodies", "history_rows"
    )


def _quarantine_invalid_rows(
    change: Transaction, table: Table, removed_parents: DataFrame | None
) -> DataFrame:
    """Move a table's invalid rows to its quarantine table and return them with their ``reason``."""
    store = change.store
    rows = change.store.read(table)
    reason, missing_parents = when(violates_any_check(table), "RULE"), None
    if table.parent:
        foreign_key = table.parent.key
        orphan_keys = find_orphans(
            rows.select(foreign_key).distinct(), store.read(table.parent), foreign_key
        )
        cascade_keys = removed_parents.select(*foreign_key, lit(False)).distinct()
        missing_parents = Lookup(
            orphan_keys.withColumn("orphaned", lit(True)).union(cascade_keys),
            foreign_key,
        )
        reason = reason.when(col("orphaned"), "ORPHAN").when(
            ~col("orphaned"), "CASCADE"
        )

    def with_reason(df: DataFrame) -> DataFrame:
        return (missing_parents.left_join(df) if missing_parents else df).withColumn(
            "reason", reason
        )

    affected_runs = Lookup(
        with_reason(rows).filter("reason IS NOT NULL").select(RUN).distinct(), [RUN]
    )
    original_rows = rewrite_touched(
        change,
        table,
        affected_runs,
        lambda df: with_reason(df).filter("reason IS NULL"),
    )
    removed = with_reason(original_rows).filter("reason IS NOT NULL")
    if affected_runs.size:
        retire_ids(change, table)
        change.append(REPAIR_QUARANTINES[table], removed)
    return removed


def _repair_and_read_quarantine(store: Store, tables: tuple[Table, ...]) -> DataFrame:
    change, removed = Transaction(store), {}
    for table in tables:
        removed[table] = _quarantine_invalid_rows(
            change, table, removed.get(table.parent)
        )
    if runs_to_refresh := [
        rows.select(RUN)
        for table, rows in removed.items()
        if table in SUMMARY_SOURCE_TABLES
    ]:
        refresh_run_summary(change, union_all(runs_to_refresh))
    repaired_store = change.publish()
    return union_all(
        repaired_store.read(REPAIR_QUARANTINES[table]).selectExpr(
            f"'{table.name}' AS table_name", RUN, f"{table.key[-1]} AS row_id", "reason"
        )
        for table in tables
    )


def repair(spark: SparkSession, run_store: str, review_store: str) -> DataFrame:
    """Enforce all range and foreign key constraints in both stores, in one transaction per store.

    An entire row is quarantined if it violates a check (RULE), has no parent (ORPHAN), or its
    parent is removed (CASCADE). Only files that contain an affected run are rewritten. Returns the
    table name, identifiers and reason for each quarantined row.
    """
    source, review = open_for_export(spark, run_store, review_store)
    archive_tables = ARCHIVE_TABLES if any(map(source.holds, ARCHIVE_TABLES)) else ()
    run_tables = RUN_STORE_TABLES + archive_tables
    tasks = [
        partial(_repair_and_read_quarantine, source, run_tables),
        partial(_repair_and_read_quarantine, review, REVIEW_DATA_TABLES),
    ]
    return union_all(run_concurrently(spark, tasks)).distinct()


def repair_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the repair and return each quarantined row with its reason."""
    return repair(spark, *create_scratch_stores(spark, folder))


def reset_and_retry_exports(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Dry-run a forced re-export of the runs in the export requests."""
    export_requests = read_table(spark, folder, REQUESTS).filter(
        col("operacao") == EXPORT_REQUEST
    )
    return reset_and_retry(
        spark, *create_scratch_stores(spark, folder), now, export_requests
    )


def refresh_stale_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the refresh and return each outdated copy with its re-export outcome."""
    return refresh_copies(spark, *create_scratch_stores(spark, folder), DEFAULT_NOW)
