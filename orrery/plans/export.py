"""Copy the final state of qualifying runs to the review store, and update the export ledger.

An export writes to two stores. The review store is published first, together with an outbox of the
outcomes and new ledger rows, and the ledger second, so the ledger never records an export whose
rows are not visible. Publishing the review store is the commit point: after a crash or a conflict,
only the outbox is delivered, and no attempt is counted twice. This requires that a run store is
always paired with the same review store.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from contextlib import suppress
from dataclasses import replace
from datetime import datetime
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from orrery.functions.clock import timestamp_ntz_literal
from orrery.functions.mechanics import angular_momentum, kinetic_energy
from orrery.model import (
    BODIES,
    EXPORT_HISTORY,
    FINAL_BODIES,
    FINAL_RESULTS,
    ITERATION,
    LEDGER,
    REVIEWED_RUNS,
    RUN,
    RUN_SUMMARY,
    RUNS,
    SNAPSHOT,
    SNAPSHOTS,
    SUCCESS,
    Field,
    Table,
    as_nullable,
)
from orrery.operators.changes import incoming_col, replace_by_key, upsert
from orrery.operators.constraints import conform_to_schema
from orrery.operators.files import merge_touched_files, replace_in_touched_files
from orrery.operators.lookup import Lookup, checkpoint_with_lookups
from orrery.operators.ordering import add_row_numbers
from orrery.operators.states import compute_final_stats, get_final_snapshot_keys
from orrery.plans.export_rules import (
    EXPORTED,
    SKIPPED,
    STANDARD_POLICY,
    STRICT_POLICY,
    WRITE_FAILED,
    ExportPolicy,
    decide_outcomes,
    ledger_write_condition,
    ledger_entries,
    build_reply,
)
from orrery.plans.ids import last_id
from orrery.reports.ledger import (
    is_retry_due,
    get_previous_runs,
    find_runs_awaiting_export,
)
from orrery.session import run_concurrently
from orrery.sources.folders import is_storage_failure
from orrery.sources.layout import LOWEST_KEY, write_parquet
from orrery.sources.metrics import compute_metrics
from orrery.sources.store import (
    Transaction,
    Properties,
    PublishConflict,
    Store,
    key_range_predicate,
    open_store,
    retry_on_conflict,
)

LEDGER_OUTBOX = replace(LEDGER, name="ledger_outbox")
OUTCOME_OUTBOX = Table(
    "outcome_outbox",
    (
        Field(RUN, "bigint"),
        Field("outcome", "string"),
        *as_nullable(
            Field("ultima_iteracao", "bigint"), Field("qtd_corpos_finais", "bigint")
        ),
    ),
    key=[RUN],
)

_LAST_EXPORT = "last_export"
_LAST_COMMAND = "last_export_command"
_SPARK_ERRORS = (Py4JJavaError, PySparkException, OSError)

_log = logging.getLogger(__name__)


class ExportPlan:
    """An export whose outcomes have been computed but not yet written.

    ``fetch_bodies`` returns the bodies of the given snapshots. ``decision`` is checkpointed, and
    lookup statistics for the runs to copy and to record in the ledger are collected as it runs.
    """

    def __init__(
        self,
        decision: DataFrame,
        fetch_bodies: Callable[[Lookup], DataFrame],
        now: datetime,
        policy: ExportPolicy,
    ):
        self.now = now
        self.policy = policy
        self._bodies_of = fetch_bodies
        is_exported = f"outcome = '{EXPORTED}'"
        self._rows, (self.exported_runs, self._copied, self.noted_runs) = (
            checkpoint_with_lookups(
                decision.withColumn(ITERATION, col("ultima_iteracao")),
                ([RUN], is_exported),
                (SNAPSHOT, is_exported),
                (
                    [RUN],
                    f"registration IS NOT NULL OR {ledger_write_condition(policy)}",
                ),
            )
        )
        self.decision = self._rows.filter("outcome IS NOT NULL")
        self.exported = self._rows.filter(is_exported)

    @property
    def final_bodies(self) -> DataFrame:
        """The final bodies of the exported runs. Only these body rows are read in full."""
        return self._bodies_of(self._copied)

    @property
    def ledger_entries(self) -> DataFrame:
        return ledger_entries(self._rows, self.now, self.policy)

    @property
    def outcomes(self) -> DataFrame:
        return _with_replies(self.decision)

    def unwritten(self) -> ExportPlan:
        """Return a copy of this plan with ``EXPORTED`` outcomes changed to ``WRITE_FAILED``."""
        failed_decision = self._rows.replace(EXPORTED, WRITE_FAILED, "outcome")
        return ExportPlan(failed_decision, self._bodies_of, self.now, self.policy)


class ReviewStoreWrites(NamedTuple):
    """The part of an :class:`ExportPlan` written to the review store, for jobs that modify it."""

    exported: DataFrame
    exported_runs: Lookup
    final_bodies: DataFrame
    now: datetime
    policy: ExportPolicy


def _with_replies(decision: DataFrame) -> DataFrame:
    return decision.select(*OUTCOME_OUTBOX.columns, build_reply().alias("resultado"))


def plan_export(
    source: Store,
    now: datetime,
    policy: ExportPolicy = STANDARD_POLICY,
    runs: DataFrame | Lookup | None = None,
    registered: DataFrame | None = None,
    late: DataFrame | None = None,
) -> ExportPlan:
    """Plan the export of the given runs (all by default), whether live or archived.

    Final-state statistics come from the store's run summary, or from the final snapshots if there
    is no summary. ``registered`` holds ledger rows to apply before the export. ``late`` holds load
    receipts for late-arriving snapshots and bodies, which are excluded from the export.
    """

    def fetch_bodies(snapshots: Lookup) -> DataFrame:
        bodies = snapshots.fetch(
            source.read(BODIES, archived=True, within=snapshots.may_hold)
        )
        return bodies if late is None else bodies.join(late, "id_corpo", "left_anti")

    requested = (
        Lookup(runs.select(RUN).distinct(), [RUN])
        if isinstance(runs, DataFrame)
        else runs
    )
    read = partial(source.read, archived=True, within=requested and requested.may_hold)
    if late is not None:
        on_time_snapshots = read(SNAPSHOTS).join(
            late.filter("id_corpo IS NULL"), SNAPSHOT, "left_anti"
        )
        final_keys = get_final_snapshot_keys(on_time_snapshots, requested)
        final_stats = compute_final_stats(final_keys, fetch_bodies(final_keys))
    elif source.has_summary:
        final_stats = [read(RUN_SUMMARY)]
    else:
        final_stats = compute_final_stats(
            get_final_snapshot_keys(read(SNAPSHOTS), requested), read(BODIES)
        )
    decision = decide_outcomes(
        read(RUNS), final_stats, read(LEDGER), policy, requested, registered
    )
    return ExportPlan(decision, fetch_bodies, now, policy)


def copy_headers(export: ExportPlan | ReviewStoreWrites, review: Transaction) -> None:
    """Upsert the run headers. A re-exported run keeps its review status."""
    headers = conform_to_schema(export.exported, REVIEWED_RUNS, export.now)
    updates = {
        column: incoming_col(column) for column in export.policy.refreshed_columns
    }
    merge = partial(upsert, new=headers, keys=[RUN], on_match=updates)
    merge_touched_files(review, REVIEWED_RUNS, export.exported_runs, merge)


def copy_results(export: ExportPlan | ReviewStoreWrites, review: Transaction) -> None:
    """Replace the final result of each exported run."""
    results = export.exported.selectExpr(
        *SNAPSHOT, "tempo_interacoes AS tempo_execucao"
    )
    replace_in_touched_files(review, FINAL_RESULTS, export.exported_runs, results)


def copy_bodies(export: ExportPlan | ReviewStoreWrites, review: Transaction) -> None:
    """Replace the stored bodies of each exported run with its final bodies, preserving IDs."""
    # The scan produces many small partitions; rebalance them into full-sized ones.
    bodies = export.final_bodies.hint("rebalance", RUN)
    if export.policy.derives_physics:
        bodies = bodies.withColumns(
            {"energia_total": kinetic_energy(), "momento_angular": angular_momentum()}
        )
    replace_in_touched_files(
        review,
        FINAL_BODIES,
        export.exported_runs,
        conform_to_schema(bodies, FINAL_BODIES),
    )


def record_history(
    export: ExportPlan | ReviewStoreWrites, review: Transaction, order: str = RUN
) -> None:
    """Append one audit event per exported run, with IDs assigned by the ``order`` column."""
    if not (export.policy.keeps_history and export.exported_runs.size):
        return
    events = export.exported.withColumns(
        {
            "status_exportacao": lit(SUCCESS),
            "qtd_corpos_exportados": col("qtd_corpos_finais"),
        }
    )
    first_id = last_id(review.store, EXPORT_HISTORY) + 1
    events = add_row_numbers(
        events, [order], "id_exportacao", first_id, export.exported_runs.size
    )
    review.append(EXPORT_HISTORY, conform_to_schema(events, EXPORT_HISTORY, export.now))


def enqueue_ledger_entries(copies: Transaction, entries: DataFrame) -> None:
    """Stage ledger rows in the review store's outbox, for :func:`open_for_export` to deliver."""
    copies.replace(LEDGER_OUTBOX, entries)
    copies.marks |= {_LAST_EXPORT: uuid.uuid4().hex, _LAST_COMMAND: ""}


def _try_write(review: Store, write: Callable[[], object]) -> bool:
    """Write to the review store, returning False on a storage failure. Other errors propagate."""
    try:
        write()
    except _SPARK_ERRORS as error:
        if not is_storage_failure(review.spark, error):
            raise
        _log.exception(
            "Cannot write to %s; the runs are left to the retry", review.root
        )
        return False
    return True


def _write_copies(export: ExportPlan, copies: Transaction) -> None:
    steps = (copy_headers, copy_results, copy_bodies, record_history)
    if export.exported_runs.size:
        run_concurrently(
            copies.store.spark, [partial(step, export, copies) for step in steps]
        )
    copies.replace(OUTCOME_OUTBOX, export.decision).write()


def _is_published(copies: Transaction) -> bool:
    """Check whether a publish succeeded even though the file system's acknowledgement was lost."""
    with suppress(*_SPARK_ERRORS):
        latest_store = open_store(copies.store.spark, copies.store.root)
        return latest_store.marks.get(_LAST_EXPORT) == copies.marks[_LAST_EXPORT]
    return False


def write_export(
    export: ExportPlan,
    source: Store,
    review: Store,
    marks: Properties | None = None,
    writer=write_parquet,
) -> ExportPlan:
    """Write a plan and the ``marks`` properties to both stores, and return the plan as executed.

    If the review store's files or its new version cannot be written, that store is left unchanged.
    The affected runs are recorded as failures in the ledger so that the retry job picks them up.
    """
    review_txn, ledger_txn = (
        Transaction(store, marks, writer, export.now) for store in (review, source)
    )
    entries = export.ledger_entries
    enqueue_ledger_entries(review_txn, entries)
    review_txn.marks |= marks or {}
    ledger_txn.marks[_LAST_EXPORT] = review_txn.marks[_LAST_EXPORT]
    written, _ = run_concurrently(
        source.spark,
        [
            partial(_try_write, review, partial(_write_copies, export, review_txn)),
            lambda: replace_in_touched_files(
                ledger_txn, LEDGER, export.noted_runs, entries
            ).write(),
        ],
    )
    if not (
        written
        and (_try_write(review, review_txn.publish) or _is_published(review_txn))
    ):
        export, ledger_txn = export.unwritten(), Transaction(
            source, marks, writer, export.now
        )
        replace_in_touched_files(
            ledger_txn, LEDGER, export.noted_runs, export.ledger_entries
        ).publish()
        return export
    try:
        ledger_txn.publish()
    except PublishConflict:
        open_for_export(source.spark, source.root, review.root)
    return export


def _has_undelivered_entries(source: Store, review: Store) -> bool:
    return review.marks.get(_LAST_EXPORT) not in (None, source.marks.get(_LAST_EXPORT))


def _read_ledger_outbox(source: Store, review: Store) -> DataFrame:
    return review.read(LEDGER_OUTBOX).join(source.read(RUNS), RUN, "left_semi")


def read_effective_ledger(source: Store, review: Store) -> DataFrame:
    """Read the ledger with any undelivered entries from the review store's outbox applied."""
    if not _has_undelivered_entries(source, review):
        return source.read(LEDGER)
    return replace_by_key(
        source.read(LEDGER), _read_ledger_outbox(source, review), [RUN]
    )


def open_for_export(
    spark: SparkSession, run_store: str, review_store: str
) -> tuple[Store, Store]:
    """Open both stores, first delivering any pending outbox entries to the ledger."""

    def deliver_outbox() -> tuple[Store, Store]:
        source = open_store(spark, run_store)
        review = open_store(spark, review_store)
        if _has_undelivered_entries(source, review):
            entries = _read_ledger_outbox(source, review)
            ledger_txn = Transaction(source, {_LAST_EXPORT: review.marks[_LAST_EXPORT]})
            runs = Lookup(entries.select(RUN), [RUN])
            source = replace_in_touched_files(
                ledger_txn, LEDGER, runs, entries
            ).publish()
        return source, review

    return retry_on_conflict(deliver_outbox)


def _export_selected_runs(
    spark: SparkSession,
    stores: tuple[str, str],
    now: datetime,
    job: str,
    choose: Callable[[Store], DataFrame | None],
    strict: bool = False,
    marks: Properties | None = None,
) -> DataFrame:
    """Export the runs selected by ``choose`` (all if it returns None), and return the outcomes.

    If the same job with the same ``now`` was interrupted between publishing the two stores, this
    call resumes it: runs that were already processed keep their outcomes and are not retried.
    """
    command = f"{job}, strict={strict}, now={now.isoformat()}"
    source, review = (open_store(spark, root) for root in stores)
    runs, prior_outcomes = choose(source), None
    if _has_undelivered_entries(source, review):
        if review.marks.get(_LAST_COMMAND) == command:
            requested = source.read(RUNS) if runs is None else runs
            prior_outcomes = review.read(OUTCOME_OUTBOX).join(
                requested, RUN, "left_semi"
            )
        source, review = open_for_export(spark, *stores)
        runs = (
            choose(source)
            if prior_outcomes is None
            else requested.join(prior_outcomes, RUN, "left_anti")
        )
    export = plan_export(
        source, now, STRICT_POLICY if strict else STANDARD_POLICY, runs
    )
    export = write_export(
        export, source, review, {**(marks or {}), _LAST_COMMAND: command}
    )
    return (
        export.outcomes
        if prior_outcomes is None
        else _with_replies(prior_outcomes).union(export.outcomes)
    )


def export_runs(
    spark: SparkSession,
    run_store: str,
    review_store: str,
    now: datetime,
    runs: DataFrame | None = None,
    strict: bool = False,
    marks: Properties | None = None,
) -> DataFrame:
    """Export the given runs (all by default), and return the outcome of each."""
    stores = run_store, review_store
    return _export_selected_runs(
        spark, stores, now, "export", lambda _: runs, strict, marks
    )


def export_waiting(
    spark: SparkSession, run_store: str, review_store: str, now: datetime
) -> DataFrame:
    """Export pending or unregistered runs, such as those with late-arriving snapshots."""

    def select_waiting_runs(source: Store) -> DataFrame:
        return find_runs_awaiting_export(source.read(RUNS), source.read(LEDGER))

    return _export_selected_runs(
        spark, (run_store, review_store), now, "waiting", select_waiting_runs
    )


def retry_failed(
    spark: SparkSession,
    run_store: str,
    review_store: str,
    now: datetime,
    strict: bool = False,
) -> DataFrame:
    """Retry the runs whose last export failed. Intended to be scheduled hourly.

    Strict mode applies a backoff: at least an hour between attempts, and at most five attempts.
    """

    def select_due_runs(source: Store) -> DataFrame:
        return source.read(LEDGER).filter(is_retry_due(now, backoff=strict))

    return _export_selected_runs(
        spark, (run_store, review_store), now, "retry", select_due_runs, strict
    )


def register_and_export_predecessors(
    source: Store,
    review: Store,
    new_runs: DataFrame,
    now: datetime,
    policy: ExportPolicy = STANDARD_POLICY,
    late: DataFrame | None = None,
    marks: Properties | None = None,
) -> DataFrame:
    """Register new runs, export the ``previous_run`` of each, and add that export's ``outcome``."""
    new_runs, (predecessors,) = checkpoint_with_lookups(
        new_runs.withColumnRenamed(RUN, "new_run").withColumn(RUN, col("previous_run")),
        ([RUN], f"{RUN} IS NOT NULL"),
    )
    new_runs = new_runs.drop(RUN).withColumnRenamed("new_run", RUN)
    registered = new_runs.select(RUN)
    if policy.stamps_first_export:
        registered = registered.withColumn(
            "data_primeira_exportacao", timestamp_ntz_literal(now)
        )
    policy = replace(policy, ignores_done=policy.skips_done)
    export = plan_export(
        source,
        now,
        policy,
        predecessors,
        conform_to_schema(registered, LEDGER, now),
        late,
    )
    decision = write_export(export, source, review, marks).decision
    outcomes = decision.select(col(RUN).alias("previous_run"), "outcome")
    default_outcome = when(col("previous_run").isNotNull(), SKIPPED)
    return new_runs.join(outcomes, "previous_run", "left").select(
        *new_runs.columns, coalesce("outcome", default_outcome).alias("outcome")
    )


def export_predecessors(
    spark: SparkSession,
    run_store: str,
    review_store: str,
    now: datetime,
    strict: bool = False,
    since: int | None = None,
) -> DataFrame:
    """Register the runs missing from the ledger, and export the predecessor of each.

    Runs execute sequentially, so a new run implies that the previous one is complete.
    With ``since``, only runs from that number onward count as new, and older runs are not sorted.
    Returns each new run with its ``previous_run`` and that predecessor's ``outcome``.
    """
    source, review = open_for_export(spark, run_store, review_store)
    since = LOWEST_KEY if since is None else since
    previous_expr = f"max(if({RUN} < {since}L, {RUN}, NULL))"
    count_expr = f"count_if({RUN} >= {since}L)"
    previous_run, recent_count = compute_metrics(
        source.read(RUNS).select(RUN), previous_expr, count_expr
    )
    first_run = since if previous_run is None else previous_run
    runs = source.read(RUNS, within=key_range_predicate(RUN, first_run)).filter(
        col(RUN) >= first_run
    )
    recent_runs = get_previous_runs(runs, recent_count + 1).filter(col(RUN) >= since)
    new_runs = recent_runs.join(
        source.read(LEDGER, within=key_range_predicate(RUN, since)), RUN, "left_anti"
    )
    return register_and_export_predecessors(
        source, review, new_runs, now, STRICT_POLICY if strict else STANDARD_POLICY
    )
