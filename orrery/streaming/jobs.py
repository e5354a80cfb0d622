"""Streaming jobs for loading, export and rating.

Each micro-batch runs through the batch job, which tracks processed records in its receipts or the
ledger. Processing is therefore idempotent when Spark replays a micro-batch after a restart.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, lit, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from orrery.functions.clock import DEFAULT_NOW, wall_clock
from orrery.functions.rules import NULL_VALUE, field_violation_conditions
from orrery.model import (
    BODIES,
    LOAD_RECORDS,
    FINAL_BODIES,
    LEDGER,
    RATINGS,
    REQUESTS,
    REVIEW_DATA_TABLES,
    REVIEWED_RUNS,
    RUN,
    RUN_STORE_TABLES,
    RUN_SUMMARY,
    RUNS,
    SNAPSHOT,
    SNAPSHOTS,
    Table,
    as_nullable,
)
from orrery.operators.summary import refresh_run_summary
from orrery.plans.export import export_predecessors
from orrery.plans.ingest import ingest_calls
from orrery.plans.loading import (
    CREATIONS,
    LOAD_QUARANTINE,
    LOAD_RECEIPTS,
    NEW_BODY,
    NEW_SNAPSHOT,
    accepted,
    load_calls,
    has_record_type,
)
from orrery.plans.rating import RATING_QUARANTINE, RATING_RECEIPTS, apply_ratings
from orrery.plans.receipts import REASON, get_unprocessed_records
from orrery.sources.folders import create_scratch_folder, written_for_now
from orrery.sources.metrics import compute_metrics
from orrery.sources.store import (
    Transaction,
    key_range_predicate,
    open_store,
    create_scratch_store,
)
from orrery.sources.tables import read_table
from orrery.streaming.feeds import compact_periodically, consume, replay

Clock = Callable[[], datetime]

HEADER_QUARANTINE = Table(
    "header_quarantine", (*as_nullable(*RUNS.fields), REASON), key=RUNS.key
)

_LOADED = (*RUN_STORE_TABLES, RUN_SUMMARY, CREATIONS, LOAD_RECEIPTS, LOAD_QUARANTINE)
_RATED = (REVIEWED_RUNS, RATINGS, RATING_RECEIPTS, RATING_QUARANTINE)


def start_loading(
    calls_df: DataFrame, checkpoint: str, run_store: str, every: str | None = None
) -> StreamingQuery:
    """Load snapshots and bodies from a stream of insert calls, which must arrive in call order."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with written_for_now(batch.sparkSession) as materialize:
            load_calls(
                batch.filter(has_record_type(NEW_SNAPSHOT, NEW_BODY)),
                run_store,
                keep=materialize,
            )
        compact_periodically(batch, batch_id, run_store, _LOADED)

    return consume(calls_df, checkpoint, process_batch, every)


def start_ingesting(
    calls_df: DataFrame,
    checkpoint: str,
    run_store: str,
    review_store: str,
    clock: Clock = wall_clock,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest sessions of calls that create and populate runs, exporting each as the next starts.

    Calls must arrive in call order. Results do not depend on micro-batch boundaries.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        ingest_calls(batch, run_store, review_store, clock())
        compact_periodically(batch, batch_id, run_store, _LOADED)
        compact_periodically(batch, batch_id, review_store, REVIEW_DATA_TABLES)

    return consume(calls_df, checkpoint, process_batch, every)


def start_exporting(
    headers_df: DataFrame,
    checkpoint: str,
    run_store: str,
    review_store: str,
    clock: Clock = wall_clock,
    every: str | None = None,
) -> StreamingQuery:
    """Store and register each incoming run, and export its predecessor.

    Headers must arrive in run number order. The latest run stays pending. Headers with missing
    required values are quarantined. Each micro-batch sorts only its own runs and the preceding one,
    and rewrites only the files that contain them.
    """
    is_incomplete = dict(field_violation_conditions(RUNS.fields))[NULL_VALUE]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store = open_store(batch.sparkSession, run_store)
        flagged_df = batch.select(RUN, is_incomplete.alias("incomplete"))
        min_run, invalid_count = compute_metrics(
            flagged_df, f"coalesce(min({RUN}), 0)", "count_if(incomplete)"
        )
        existing_df = store.read(RUNS, within=key_range_predicate(RUN, min_run)).filter(
            col(RUN) >= min_run
        )
        transaction = Transaction(store).append(
            RUNS,
            get_unprocessed_records(batch.filter(~is_incomplete), existing_df, RUN),
        )
        if invalid_count:
            invalid_df = batch.filter(is_incomplete).withColumn(
                "reason", lit(NULL_VALUE)
            )
            transaction.append(
                HEADER_QUARANTINE, invalid_df.subtract(store.read(HEADER_QUARANTINE))
            )
        refresh_run_summary(transaction, batch).publish()
        export_predecessors(spark, run_store, review_store, clock(), since=min_run)
        compact_periodically(batch, batch_id, run_store, (RUNS, LEDGER, RUN_SUMMARY))
        compact_periodically(batch, batch_id, review_store, REVIEW_DATA_TABLES)

    return consume(headers_df, checkpoint, process_batch, every)


def start_rating(
    requests_df: DataFrame,
    checkpoint: str,
    review_store: str,
    clock: Clock = wall_clock,
    every: str | None = None,
) -> StreamingQuery:
    """Keep ratings and review statuses up to date. Requests may be duplicated or out of order."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        apply_ratings(batch, review_store, clock())
        compact_periodically(batch, batch_id, review_store, _RATED)

    return consume(requests_df, checkpoint, process_batch, every)


def stream_load_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the insert calls as a stream and summarize what was added to each snapshot."""
    root = create_scratch_store(spark, folder, [RUNS, SNAPSHOTS], history=False)
    calls_df = read_table(spark, folder, LOAD_RECORDS)
    replay(
        calls_df,
        LOAD_RECORDS,
        col("id_carga"),
        lambda *args: start_loading(*args, root),
    )
    store = open_store(spark, root)
    new_snapshots_df = (
        store.read(LOAD_RECEIPTS).filter(accepted(NEW_SNAPSHOT)).select(SNAPSHOT)
    )
    return (
        store.read(BODIES)
        .unionByName(new_snapshots_df, allowMissingColumns=True)
        .groupBy(SNAPSHOT)
        .agg(
            bool_or(col("id_corpo").isNull()).alias("new_snapshot"),
            count("id_corpo").alias("new_bodies"),
            F.sum("massa_corpo").alias("new_mass"),
        )
    )


def stream_export(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Stream run headers into scratch stores and return the ledger with exported body counts."""
    roots = create_scratch_store(
        spark, folder, [SNAPSHOTS, BODIES], history=False
    ), create_scratch_folder(spark)
    headers_df = read_table(spark, folder, RUNS)
    replay(
        headers_df,
        RUNS,
        col(RUN),
        lambda *args: start_exporting(*args, *roots, lambda: now),
    )
    run_store, review_store = (open_store(spark, root) for root in roots)
    body_counts_df = (
        review_store.read(FINAL_BODIES)
        .groupBy(RUN)
        .agg(count("*").alias("exported_bodies"))
    )
    return (
        run_store.read(LEDGER)
        .select(
            RUN,
            "status_exportacao",
            "data_ultima_tentativa",
            "num_tentativas",
            "qtd_corpos_finais",
        )
        .join(body_counts_df, RUN, "left")
        .fillna(0, ["exported_bodies"])
    )


def stream_ratings(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Stream requests in send order and return each rated run's status and rating statistics."""
    root = create_scratch_store(spark, folder, [REVIEWED_RUNS], history=False)
    sent_at = unix_seconds(col("enviado_em").cast("timestamp"))
    requests_df = read_table(spark, folder, REQUESTS)
    replay(
        requests_df,
        REQUESTS,
        sent_at,
        lambda *args: start_rating(*args, root, lambda: now),
    )
    store = open_store(spark, root)
    rating_stats_df = (
        store.read(RATINGS)
        .join(
            store.read(RATING_RECEIPTS).select("id_avaliacao", "id_pedido"),
            "id_avaliacao",
        )
        .groupBy(RUN)
        .agg(
            count("*").alias("new_ratings"),
            avg("nota_interesse").alias("mean_score"),
            F.max("id_pedido").alias("last_request"),
        )
    )
    return (
        store.read(REVIEWED_RUNS)
        .select(RUN, "status_avaliacao")
        .join(rating_stats_df, RUN)
    )
