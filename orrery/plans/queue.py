"""Process a queue of mixed requests in one batch, with the same result as sequential processing.

Only deletes and renumberings change which run a number refers to, so they are resolved first
(``moves``). That gives every request the ``origin`` of its target run: the number that run had at
the start of the batch. Each run is then exported once, under the number it has at its first export
request.

The review store is published first, with all responses. Ledger entries, ratings, deletions and
renumberings derive from those responses, so a restart completes them without re-evaluating requests.
"""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    min_by,
    struct,
    try_add,
    when,
)

from orrery.functions.clock import DEFAULT_NOW, timestamp_ntz_literal
from orrery.functions.rules import UNKNOWN_TYPE, first_match
from orrery.model import (
    FAILURE,
    ITERATION,
    REQUESTS,
    REVIEWED_RUNS,
    RUN,
    RUNS,
    Field,
    Table,
    as_nullable,
)
from orrery.operators.lookup import Lookup, checkpoint_with_lookups
from orrery.operators.summary import refresh_run_summary
from orrery.plans import export
from orrery.plans.cascades import (
    DELETE_REQUEST,
    NEW_NUMBER,
    RENUMBER_REQUEST,
    edit_cascading,
)
from orrery.plans.export_dry_runs import EXPORT_REQUEST
from orrery.plans.export_rules import ALREADY_DONE, EXPORTED, NOT_FOUND
from orrery.plans.moves import (
    DELETED,
    REJECTED,
    RENUMBERED,
    has_operation,
    replay_moves,
    with_origins,
)
from orrery.plans.rating import RATING_REQUEST, apply_ratings, rating_rejection_reason
from orrery.plans.receipts import read_receipts_since, get_unprocessed_records
from orrery.reports.snapshots import LOOKUP_REQUEST
from orrery.session import run_concurrently
from orrery.sources.folders import checkpointed
from orrery.sources.metrics import run_with_row_count
from orrery.sources.store import (
    Transaction,
    Store,
    standalone_table_path,
    create_scratch_stores,
)
from orrery.sources.tables import read_validated_input

ANSWERS = Table(
    "request_answers",
    (
        *REQUESTS.fields,
        Field("outcome", "string"),
        *as_nullable(Field("origin", "bigint")),
    ),
    key=REQUESTS.key,
)
_LATEST_ANSWERS = Table("latest_request_answers", ANSWERS.fields, key=ANSWERS.key)

RATED, FOUND = "RATED", "FOUND"

_LAST_QUEUE = "last_queue"


def _stage_review_writes(plan: export.ExportPlan, change: Transaction) -> Lookup:
    """Stage the review store writes for exported runs.

    Returns a lookup from each run number to the first request that exported it (``entered``).
    If several runs are exported under one number, the first supplies the header and the last
    supplies the results and bodies.
    """
    header_columns = [name for name in RUNS.columns if name != RUN]
    result_columns = ITERATION, "tempo_interacoes", "qtd_corpos_finais"
    exports_by_number = plan.exported.groupBy("number").agg(
        F.min("turn").alias("entered"),
        min_by(struct(*header_columns), "turn").alias("header"),
        max_by(RUN, "turn").alias("origin"),
        *(max_by(name, "turn").alias(name) for name in result_columns),
    )
    exports_by_number, (number_lookup, origin_lookup) = checkpoint_with_lookups(
        exports_by_number.withColumnRenamed("number", RUN),
        ([RUN], "true"),
        (["origin"], "true"),
    )
    bodies = origin_lookup.widened(exports_by_number.select("origin", RUN)).inner_join(
        plan.final_bodies.withColumnRenamed(RUN, "origin")
    )
    result_writes = export.ReviewStoreWrites(
        exports_by_number, number_lookup, bodies, plan.now, plan.policy
    )
    header_writes = result_writes._replace(
        exported=exports_by_number.select(RUN, "header.*", "qtd_corpos_finais")
    )
    history_writes = result_writes._replace(
        exported=plan.exported.withColumn(RUN, col("number")),
        exported_runs=plan.exported_runs,
    )
    steps = [
        partial(export.copy_headers, header_writes, change),
        partial(export.copy_results, result_writes, change),
        partial(export.copy_bodies, result_writes, change),
        partial(export.record_history, history_writes, change, order="turn"),
    ]
    run_concurrently(change.store.spark, steps)
    return number_lookup.widened(exports_by_number.select(RUN, "entered"))


def _stage_export_requests(
    requests: DataFrame, source: Store, change: Transaction, now: datetime
) -> DataFrame:
    """Stage the writes for export requests and join the export results onto every request.

    Adds the run's first export request (``turn``), its outcome (``verdict``), and the first request
    that exported a run under that number (``entered``).
    """
    requests_by_run = requests.filter(has_operation(EXPORT_REQUEST)).groupBy(
        col("origin").alias(RUN)
    )
    requests_by_run = requests_by_run.agg(
        F.min("id_pedido").alias("turn"),
        min_by(RUN, "id_pedido").alias("number"),
        (count("*") - 1).cast("int").alias("repeats"),
    )
    request_lookup = Lookup(requests_by_run, [RUN])
    plan = export.plan_export(source, now, runs=request_lookup)

    repeats = col("repeats")
    attempts_col = "num_tentativas"
    last_attempt_col = "data_ultima_tentativa"
    failed_retries = when(col("status_exportacao") == FAILURE, repeats).otherwise(0)
    retry_updates = {
        attempts_col: coalesce(try_add(attempts_col, failed_retries), attempts_col),
        last_attempt_col: when(repeats > 0, timestamp_ntz_literal(now)).otherwise(
            col(last_attempt_col)
        ),
    }
    entries = request_lookup.left_join(plan.ledger_entries)
    export.enqueue_ledger_entries(change, entries.withColumns(retry_updates))

    outcomes = plan.decision.selectExpr(
        f"{RUN} AS origin", "outcome AS verdict", "turn"
    )
    outcome_lookup = Lookup(outcomes, ["origin"], stable=True, measure_text=True)
    return _stage_review_writes(plan, change).left_join(
        outcome_lookup.left_join(requests)
    )


def _resolve_request_outcomes(requests: DataFrame, review: Store) -> DataFrame:
    """Compute the ``outcome`` of requests already joined to their runs and export results."""
    reviewed_runs = review.read(REVIEWED_RUNS).selectExpr(RUN, "true AS reviewed")
    in_review = expr("(reviewed OR entered < id_pedido) IS TRUE")
    needs_run = has_operation(
        EXPORT_REQUEST, LOOKUP_REQUEST, DELETE_REQUEST, RENUMBER_REQUEST
    )
    outcome = first_match(
        [
            (
                RATED,
                has_operation(RATING_REQUEST)
                & rating_rejection_reason(in_review, needs_score=True).isNull(),
            ),
            (REJECTED, has_operation(RATING_REQUEST)),
            (UNKNOWN_TYPE, ~needs_run.eqNullSafe(True)),
            (NOT_FOUND, col("origin").isNull()),
            (FOUND, has_operation(LOOKUP_REQUEST)),
            (DELETED, has_operation(DELETE_REQUEST)),
            (RENUMBERED, col("moved")),
            (REJECTED, has_operation(RENUMBER_REQUEST)),
            (ALREADY_DONE, expr(f"verdict = '{EXPORTED}' AND id_pedido > turn")),
        ]
    ).otherwise(col("verdict"))
    return (
        requests.join(reviewed_runs, RUN, "left")
        .withColumn("outcome", outcome)
        .select(ANSWERS.columns)
    )


def _open_and_recover_stores(
    spark: SparkSession, stores: tuple[str, str], now: datetime
) -> tuple[Store, Store]:
    """Open both stores, first applying any pending changes from the latest responses."""
    source, review = export.open_for_export(spark, *stores)
    if (queue_id := review.marks.get(_LAST_QUEUE)) in (
        None,
        source.marks.get(_LAST_QUEUE),
    ):
        return source, review
    responses = review.read(_LATEST_ANSWERS)
    outcome = col("outcome")
    apply_ratings(responses.filter(outcome == RATED), review.root, now)
    final_number = max_by(when(outcome == RENUMBERED, col(NEW_NUMBER)), "id_pedido")
    moves_by_run = responses.filter(outcome.isin(DELETED, RENUMBERED)).groupBy(
        col("origin").alias(RUN)
    )
    run_mapping = Lookup(
        moves_by_run.agg(final_number.alias("number"), lit(True).alias("moved")), [RUN]
    )

    def apply_run_mapping(df: DataFrame) -> DataFrame:
        retained_rows = run_mapping.left_join(df).filter(
            "moved IS NULL OR number IS NOT NULL"
        )
        return retained_rows.withColumn(RUN, coalesce("number", RUN))

    change = edit_cascading(
        Transaction(source, {_LAST_QUEUE: queue_id}, now=now),
        RUNS,
        run_mapping,
        apply_run_mapping,
    )
    refresh_run_summary(
        change, run_mapping.rows.select(RUN).union(run_mapping.rows.select("number"))
    ).publish()
    return export.open_for_export(spark, *stores)


def work_off(
    spark: SparkSession, requests: str, run_store: str, review_store: str, now: datetime
) -> DataFrame:
    """Apply each request in a folder exactly once, in id order, and return the outcomes.

    Every request sees the effects of all earlier requests, in both stores.
    """
    incoming = read_validated_input(spark, requests, REQUESTS)
    stores = (run_store, review_store)
    source, review = _open_and_recover_stores(spark, stores, now)
    unprocessed = get_unprocessed_records(
        incoming, read_receipts_since(review, ANSWERS, incoming), "id_pedido"
    )
    unprocessed, request_count = run_with_row_count(unprocessed, checkpointed)
    resolved = with_origins(
        unprocessed, request_count, replay_moves(unprocessed, source), source.read(RUNS)
    )
    change = Transaction(review, {_LAST_QUEUE: uuid.uuid4().hex}, now=now)
    responses = checkpointed(
        _resolve_request_outcomes(
            _stage_export_requests(checkpointed(resolved), source, change, now), review
        )
    )
    change.append(ANSWERS, responses).replace(_LATEST_ANSWERS, responses).publish()
    _, review = _open_and_recover_stores(spark, stores, now)
    stored_responses = review.read(ANSWERS).join(incoming, "id_pedido", "left_semi")
    return stored_responses.select("id_pedido", "operacao", RUN, "outcome")


def apply_request_queue(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Dry-run the whole request queue and return each request's outcome."""
    return work_off(
        spark,
        standalone_table_path(folder, REQUESTS),
        *create_scratch_stores(spark, folder),
        now,
    )
