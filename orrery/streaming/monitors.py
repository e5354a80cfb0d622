"""Streaming monitors for throughput and run progress. Neither ever drops late-arriving rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    expr,
    lit,
    max_by,
    shiftright,
)
from pyspark.sql.streaming import StreamingQuery

from orrery.functions.clock import start_of_hour
from orrery.model import (
    BODIES,
    LOAD_RECORDS,
    ITERATION,
    MIN_FINAL_BODIES,
    RUN,
    SNAPSHOT,
    Field,
    Table,
)
from orrery.operators.lookup import Lookup
from orrery.sources.folders import checkpointed, create_scratch_folder
from orrery.sources.store import Transaction, Store, open_store
from orrery.sources.tables import read_table
from orrery.streaming.feeds import compact_periodically, consume, replay

RUN_PROGRESS = Table(
    "run_progress",
    (
        *(
            Field(name, "bigint")
            for name in (RUN, "states", "latest_iteration", "latest_bodies")
        ),
        Field("has_three_bodies", "boolean"),
    ),
    key=[RUN],
)

_HOUR_AND_KIND = (Field("hour_start", "timestamp_ntz"), Field("tipo", "string"))
THROUGHPUT = Table(
    "feed_throughput",
    (*_HOUR_AND_KIND, Field("deliveries", "bigint"), Field("calls", "bigint")),
    key=["hour_start", "tipo"],
)
# Bitmap of the call IDs seen so far, with 64 consecutive IDs per block.
SEEN_CALLS = Table(
    "seen_calls",
    (Field("id_block", "bigint"), Field("seen", "bigint")),
    key=["id_block"],
)


def _begin_batch_transaction(
    batch_id: int, store: Store, table: Table
) -> Transaction | None:
    """Return a transaction that marks a batch as merged into a table, or None if already merged."""
    marker_key = f"{table.name}_batch"
    last_batch_id = store.marks.get(marker_key, -1)
    if batch_id < last_batch_id:
        raise ValueError(f"{store.root} was filled from another stream checkpoint")
    return (
        Transaction(store, {marker_key: batch_id}) if batch_id > last_batch_id else None
    )


def advance_throughput(calls: DataFrame, batch_id: int, output: str) -> None:
    """Idempotently merge a micro-batch of calls into the hourly totals.

    Deduplication needs every call ID ever seen, and a watermark would drop late calls. The IDs are
    therefore persisted in a table, where each batch reads and appends only the blocks it touches.
    """
    store = open_store(calls.sparkSession, output)
    if not (txn := _begin_batch_transaction(batch_id, store, THROUGHPUT)):
        return
    batch_stats = checkpointed(
        calls.groupBy(
            start_of_hour(col("enviado_em")).alias("hour_start"),
            "tipo",
            shiftright("id_carga", 6).alias("id_block"),
        ).agg(
            count("*").alias("deliveries"),
            bit_or(expr("shiftleft(1L, int(id_carga & 63))")).alias("bits"),
        )
    )
    batch_blocks = Lookup(batch_stats.select("id_block").distinct(), ["id_block"])
    seen_bitmaps = (
        store.read(SEEN_CALLS).groupBy("id_block").agg(bit_or("seen").alias("old"))
    )
    updates = batch_stats.join(batch_blocks.matching(seen_bitmaps), "id_block", "left")
    updates = updates.withColumn("seen", expr("bits & ~nvl(old, 0L)"))
    totals = (
        updates.select(*THROUGHPUT.key, "deliveries", bit_count("seen").alias("calls"))
        .union(store.read(THROUGHPUT))
        .groupBy(THROUGHPUT.key)
        .agg(*(F.sum(name).alias(name) for name in ("deliveries", "calls")))
    )
    txn.append(SEEN_CALLS, updates.filter("seen != 0")).replace(
        THROUGHPUT, totals
    ).publish()
    compact_periodically(calls, batch_id, output, [SEEN_CALLS])


def start_throughput(
    calls: DataFrame, checkpoint: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Count deliveries and distinct calls per hour and record type; see :func:`read_throughput`."""
    return consume(calls, checkpoint, partial(advance_throughput, output=output), every)


def read_throughput(spark: SparkSession, output: str) -> DataFrame:
    """Read the current hourly ingestion totals."""
    return open_store(spark, output).read(THROUGHPUT)


def advance_progress(states: DataFrame, batch_id: int, progress_store: str) -> None:
    """Idempotently merge a micro-batch of body states into the progress table."""
    store = open_store(states.sparkSession, progress_store)
    if not (txn := _begin_batch_transaction(batch_id, store, RUN_PROGRESS)):
        return
    count_cols = ("states", "latest_bodies")
    updates = states.select(
        RUN,
        col(ITERATION).alias("latest_iteration"),
        *(lit(1).alias(name) for name in count_cols),
    )
    progress = (
        updates.unionByName(store.read(RUN_PROGRESS).select(updates.columns))
        .groupBy(RUN, "latest_iteration")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .groupBy(RUN)
        .agg(
            F.sum("states").alias("states"),
            F.max("latest_iteration").alias("latest_iteration"),
            max_by("latest_bodies", "latest_iteration").alias("latest_bodies"),
        )
        .withColumn("has_three_bodies", col("latest_bodies") >= MIN_FINAL_BODIES)
    )
    txn.replace(RUN_PROGRESS, progress).publish()


def start_progress(
    states: DataFrame, checkpoint: str, progress_store: str, every: str | None = None
) -> StreamingQuery:
    """Track each run's latest iteration and its body count, handling out-of-order rows."""
    process_batch = partial(advance_progress, progress_store=progress_store)
    return consume(states, checkpoint, process_batch, every)


def stream_feed_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Replay insert calls as a stream and count deliveries and distinct calls per hour and type."""
    output = create_scratch_folder(spark)
    calls = read_table(spark, folder, LOAD_RECORDS).select(
        "id_carga", "enviado_em", "tipo"
    )
    replay(
        calls,
        LOAD_RECORDS,
        col("id_carga"),
        lambda *args: start_throughput(*args, output),
    )
    return read_throughput(spark, output)


def stream_run_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Replay body states as a stream in arrival order and return each run's progress."""
    store_path = create_scratch_folder(spark)
    states = read_table(spark, folder, BODIES).select("id_corpo", *SNAPSHOT)
    replay(
        states, BODIES, col("id_corpo"), lambda *args: start_progress(*args, store_path)
    )
    return open_store(spark, store_path).read(RUN_PROGRESS)
