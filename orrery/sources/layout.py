"""Physical layout of Parquet tables: always sorted, optionally range-partitioned or bucketed.

*Range partitioning* writes each fixed-size range of run numbers to its own folder, so a query on
some runs neither lists nor opens the files of other ranges. *Bucketing* hashes snapshots into a
fixed number of files, so Spark can join and group by snapshot without shuffling bodies. Because it
spreads every run across all buckets, it suits stores that are mostly analysed with full scans.
"""

from __future__ import annotations

import atexit
import uuid
from contextlib import suppress
from posixpath import dirname
from typing import NamedTuple

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, pmod, substring_index

from orrery.model import RUN, SNAPSHOT, Table
from orrery.sources import folders
from orrery.sources.metrics import run_with_metrics

RUN_RANGE_COLUMN = "run_range"
LOWEST_KEY = -(1 << 63)
HIGHEST_KEY = (1 << 63) - 1

# Maps each folder to the [min, max] bounds of its leading sort column.
KeyRanges = dict[str, list[int]]

# The store's manifest records which folders are complete, so _SUCCESS files are unnecessary.
_NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


class Layout(NamedTuple):
    """The number of runs per range partition and the bucket count. 0 disables either one."""

    runs_per_range: int = 0
    buckets: int = 0

    def as_marks(self) -> dict[str, int]:
        """Return this layout as store properties."""
        if min(self) < 0:
            raise ValueError(
                "neither the size of a range nor the buckets can be negative"
            )
        return self._asdict()

    def range_number(self) -> Column:
        """Return the range partition index of each row's run. Range 0 starts at run 0."""
        range_size = f"{self.runs_per_range}L"
        return expr(f"{RUN} div {range_size} - if({RUN} % {range_size} < 0, 1, 0)")

    def bounds(self, range_index: int) -> list[int]:
        first_run = range_index * self.runs_per_range
        return [
            max(first_run, LOWEST_KEY),
            min(first_run + self.runs_per_range - 1, HIGHEST_KEY),
        ]

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by range so that tasks do not each write a small file to every range.

        Spark splits ranges that are too large for one task. Bucketed data is rebalanced on write.
        """
        if self.buckets or not self.runs_per_range:
            return rows
        return (
            rows.withColumn(RUN_RANGE_COLUMN, self.range_number())
            .hint("rebalance", RUN_RANGE_COLUMN)
            .drop(RUN_RANGE_COLUMN)
        )


def _write_sorted(table: Table, rows: DataFrame, path: str) -> KeyRanges:
    sort_key = table.layout[0]
    min_max_exprs = (
        [f"min({sort_key})", f"max({sort_key})"]
        if table.types[sort_key] == "bigint"
        else []
    )
    rows = rows.sortWithinPartitions(*table.layout)
    _, (row_count, *key_range) = run_with_metrics(
        rows,
        ["count(*)", *min_max_exprs],
        lambda df: df.write.save(path, "parquet", **_NO_SUCCESS_FILE_OPTIONS),
    )
    has_key_range = key_range and None not in key_range
    return (
        {path: key_range if has_key_range else [LOWEST_KEY, HIGHEST_KEY]}
        if row_count
        else {}
    )


def _write_buckets(table: Table, rows: DataFrame, path: str, num_buckets: int) -> None:
    """Write bucketed files through a temporary external table.

    Spark only writes buckets to named tables. Dropping an external table keeps its files.
    """
    table_name = f"orrery_{uuid.uuid4().hex}"
    partition_columns = [RUN_RANGE_COLUMN] if RUN_RANGE_COLUMN in rows.columns else []
    bucketed_df = rows.withColumn("_bucket", pmod(F.hash(*SNAPSHOT), lit(num_buckets)))
    writer = (
        bucketed_df.hint("rebalance", *partition_columns, "_bucket")
        .drop("_bucket")
        .write
    )
    writer = writer.bucketBy(num_buckets, *SNAPSHOT).sortBy(*table.layout)
    writer.saveAsTable(
        table_name, "parquet", partitionBy=partition_columns or None, path=path
    )
    rows.sparkSession.sql(f"DROP TABLE {table_name}")


def write_parquet(
    table: Table, rows: DataFrame, path: str, layout: Layout = Layout()
) -> KeyRanges:
    """Write rows to a new folder using the table's schema and sort order.

    Returns the folders that received rows, with their key ranges.
    """
    rows = rows.selectExpr(table.casts)
    key_ranges = {}
    if layout.runs_per_range:
        rows = rows.withColumn(
            RUN_RANGE_COLUMN, coalesce(layout.range_number(), lit(0))
        )
    if layout.buckets:
        _write_buckets(table, rows, path, layout.buckets)
    elif layout.runs_per_range:
        rows.sortWithinPartitions(RUN_RANGE_COLUMN, *table.layout).write.partitionBy(
            RUN_RANGE_COLUMN
        ).parquet(path)
    else:
        return _write_sorted(table, rows, path)
    for folder in folders.matches(rows.sparkSession, f"{path}/{RUN_RANGE_COLUMN}=*"):
        range_index = folder.rpartition("=")[2]
        key_ranges[f"{path}/{RUN_RANGE_COLUMN}={range_index}"] = layout.bounds(
            int(range_index)
        )
    return key_ranges if layout.runs_per_range else {path: [LOWEST_KEY, HIGHEST_KEY]}


def read_paths(spark: SparkSession, table: Table, paths: list[str]) -> DataFrame:
    """Read Parquet files with the table's declared schema."""
    if paths:
        return spark.read.schema(table.schema).parquet(*paths)
    null_columns = (
        f"CAST(NULL AS {column.type}) AS {column.name}" for column in table.fields
    )
    return spark.sql(f"SELECT {', '.join(null_columns)} LIMIT 0")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _drop_table_quietly(spark: SparkSession, name: str) -> None:
    with suppress(Py4JError, PySparkException, OSError):
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def read_catalogued(
    spark: SparkSession, table: Table, paths: KeyRanges, num_buckets: int
) -> DataFrame:
    """Like :func:`read_paths`, but expose bucketing and each folder's run range to Spark.

    Spark only gets this metadata from a catalog, so the folders are registered as partitions of an
    external table that is dropped on exit. A filter on a single run then triggers partition
    pruning, wherever it appears in the query.
    """
    fingerprint = uuid.uuid5(
        uuid.NAMESPACE_URL, repr([spark.sparkContext.applicationId, *paths])
    )
    table_name = f"orrery_{table.name}_{fingerprint.hex}"
    files = {path for path in paths if path.endswith(".parquet")}
    key_ranges = {
        dirname(path) if path in files else path: bounds
        for path, bounds in paths.items()
    }
    partition_specs = (
        f"PARTITION (folder = {index}, low = '{low}', high = '{high}') LOCATION {_quote_sql_string(path)}"
        for index, (path, (low, high)) in enumerate(key_ranges.items())
    )
    if not spark.catalog.tableExists(table_name):
        bucket_clause = (
            f"CLUSTERED BY ({', '.join(SNAPSHOT)}) INTO {num_buckets} BUCKETS"
            if num_buckets
            else ""
        )
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table_name} ({table.schema}) USING parquet
            PARTITIONED BY (folder int, low bigint, high bigint) {bucket_clause}
            LOCATION {_quote_sql_string(folders.create_scratch_folder(spark))}"""
        )
        atexit.register(_drop_table_quietly, spark, table_name)
    spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(partition_specs)}")
    # True for every row, but Spark propagates a filtered run number into it to prune partitions.
    df = spark.table(table_name).filter(f"NOT (({RUN} < low OR {RUN} > high) <=> true)")
    partial_folders = set(map(dirname, files))
    listed_files = {
        path
        for folder in partial_folders
        for path in folders.matches(spark, f"{folder}/*.parquet")
    }
    if superseded := ["/".join(path.split("/")[-2:]) for path in listed_files - files]:
        df = df.filter(
            ~substring_index("_metadata.file_path", "/", -2).isin(superseded)
        )
    return df.select(table.columns)
