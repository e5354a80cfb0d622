"""Stream Parquet files as they arrive in a folder, and replay tables as file streams."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from orrery.model import Table
from orrery.operators.ordering import split_into_batches
from orrery.plans.upkeep import compact_table
from orrery.sources.folders import create_scratch_folder
from orrery.sources.footers import validate_file_schemas
from orrery.sources.metrics import compute_metrics
from orrery.sources.store import open_store, retry_on_conflict

REPLAY_DELIVERIES = 3
BATCHES_PER_COMPACTION = 32

_FILE = "_inbox_file"


def read_file_stream(
    spark: SparkSession, inbox: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the files in a folder, oldest first, with the table's declared schema.

    Each row includes its source file path so that :func:`consume` can validate the file's schema.
    """
    reader = spark.readStream.schema(table.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(inbox)).withColumn(_FILE, col("_metadata.file_path"))


def _validate_batch(batch: DataFrame) -> DataFrame:
    """Validate the schemas of a batch's source files and drop the file path column.

    A file with a missing column fails here, before its rows can be mistaken for invalid records.
    """
    df = batch.drop(_FILE)
    if _FILE in batch.columns:
        (files,) = compute_metrics(batch.select(_FILE), f"collect_set({_FILE})")
        validate_file_schemas(batch.sparkSession, files, dict(df.dtypes))
    return df


def compact_periodically(
    batch: DataFrame, number: int, root: str, tables: Iterable[Table]
) -> None:
    """Compact small files in the given tables every ``BATCHES_PER_COMPACTION`` micro-batches."""
    if (number + 1) % BATCHES_PER_COMPACTION == 0:
        store = open_store(batch.sparkSession, root)
        for table in tables:
            store = compact_table(store, table, small_only=True)


def consume(
    stream: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, int], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``process_batch``, which must be idempotent.

    If ``every`` sets a trigger interval, such as ``"1 minute"``, the query keeps running. Otherwise
    it stops after processing the available data, and the next start resumes from the checkpoint.
    A malformed input file fails the query; replace it under the same name and restart to load it.
    """

    def validate_and_process(batch: DataFrame, number: int) -> None:
        retry_on_conflict(process_batch, _validate_batch(batch), number)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", str(checkpoint))
        .trigger(**trigger)
        .foreachBatch(validate_and_process)
        .start()
    )


def replay(
    df: DataFrame,
    table: Table,
    arrival_order: Column,
    start: Callable[[DataFrame, str], StreamingQuery],
    num_batches: int = REPLAY_DELIVERIES,
) -> None:
    """Replay rows through a streaming job in roughly equal batches, by ascending ``arrival_order``.

    ``start`` takes the stream and a checkpoint folder. The job is restarted for each batch and
    resumes from its checkpoint, like a scheduled incremental job.
    """
    spark = df.sparkSession
    table = replace(
        table, fields=tuple(field for field in table.fields if field.name in df.columns)
    )
    inbox = create_scratch_folder(spark)
    checkpoint = create_scratch_folder(spark)
    for batch in split_into_batches(df, arrival_order, num_batches):
        batch.write.mode("append").parquet(inbox)
        start(read_file_stream(spark, inbox, table), checkpoint).awaitTermination()
