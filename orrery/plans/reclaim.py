"""Garbage-collect the files that a store no longer references, after a grace period.

Data files are immutable, so purges, compactions and interrupted jobs leave unreferenced files
behind. Cleanup uses mark and sweep: it compares the files on disk with the version manifests to
find when each became unused, then deletes those past the grace period.

The library only deletes files written by the current process. Files from earlier processes are
still marked, and are reported as ``DUE`` for removal with file system tools.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    concat,
    explode,
    expr,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    substr,
    unix_millis,
    when,
)

from orrery.functions.clock import timestamp_ntz_literal
from orrery.session import run_concurrently
from orrery.sources import folders
from orrery.sources.metrics import compute_metrics, run_with_metrics
from orrery.sources.store import Transaction, Store, open_store, version_file

GRACE_HOURS = 24.0
WAITING = "WAITING"
DUE = "DUE"
DELETED = "DELETED"

# A job's output folders are named after the version that it intends to publish.
_JOB_FOLDER_PATTERN = "^([^/]+/([0-9]{10})-[0-9a-f]{12})/"
_DELETE_BATCH_SIZE = 1024


def _millis_to_utc_sql(millis: str) -> str:
    return f"timestampadd(MILLISECOND, {millis}, TIMESTAMP_NTZ '1970-01-01')"


def list_files_on_disk(store: Store) -> DataFrame:
    """List the relative ``path``, ``bytes`` and ``changed_at`` of every data file in the store.

    The incomplete output of a killed job is reported as a single file.
    """
    spark, root = store.spark, store.root
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.option("pathGlobFilter", "*.parquet").load(root)
    listing = files.select(
        "path", "length", unix_millis("modificationTime").alias("millis")
    )
    for folder in folders.matches(spark, f"{root}/*/*-*/_temporary"):
        size, millis = folders.get_size_and_mtime(spark, folder)
        listing = listing.union(spark.sql("VALUES (?, ?, ?)", [folder, size, millis]))
    return listing.select(
        substr("path", length(lit(root)) + 2).alias("path"),
        col("length").alias("bytes"),
        expr(_millis_to_utc_sql("millis")).alias("changed_at"),
    ).filter(col("path").rlike(_JOB_FOLDER_PATTERN))


def _read_version_history(store: Store) -> DataFrame:
    """Read each retained ``version`` up to the current one, with its timestamp and ``entries``."""
    schema = (
        "version bigint, published_at timestamp_ntz, paths map<string, array<string>>"
    )
    written_at = _millis_to_utc_sql("unix_millis(_metadata.file_modification_time)")
    return (
        store.spark.read.json(f"{store.root}/_versions/*.json", schema, mode="FAILFAST")
        .filter(col("version") <= store.version)
        .selectExpr(
            "version",
            f"coalesce(published_at, {written_at}) AS published_at",
            "flatten(map_values(paths)) AS entries",
        )
    )


def _list_files_with_usage(
    store: Store, history: DataFrame, oldest_version: int
) -> DataFrame:
    """List every file with its job's ``folder`` and ``unused_since``, which is null while in use.

    A file becomes unused at the version after the last one that references it or its folder. A file
    that no version references is unused from when it was written or when another job published its
    target version, whichever is earlier.
    """
    entries = history.select("version", explode("entries").alias("entry"))
    files = list_files_on_disk(store).withColumns(
        {
            "folder": regexp_extract("path", _JOB_FOLDER_PATTERN, 1),
            "meant_for": regexp_extract("path", _JOB_FOLDER_PATTERN, 2).cast("bigint"),
        }
    )
    path_and_parent = array("path", regexp_replace("path", "/[^/]*$", ""))
    file_usage = (
        files.withColumn("entry", explode(path_and_parent))
        .join(
            entries.groupBy("entry").agg(F.max("version").alias("last_use")),
            "entry",
            "left",
        )
        .groupBy(files.columns)
        .agg(F.max("last_use").alias("last_use"))
        .withColumn(
            "version",
            expr(f"coalesce(last_use + 1, greatest(meant_for, {oldest_version}))"),
        )
    )
    unused_since = expr(
        "if(last_use IS NULL, least(changed_at, published_at), published_at)"
    )
    return file_usage.join(history.drop("entries"), "version", "left").withColumn(
        "unused_since", unused_since
    )


def clean_up(
    spark: SparkSession, store: str, now: datetime, grace_hours: float = GRACE_HOURS
) -> DataFrame:
    """Delete this process's files once unused for ``grace_hours``, and report all unused files.

    Returns each unused ``path`` with its ``bytes``, ``unused_since`` and ``outcome``: WAITING in
    the grace period, DELETED, or DUE if another process wrote it. A DUE path is safe to delete.
    Timestamps come from the jobs' own clocks, and the grace period must exceed the longest read.

    Files that are in use or outside the store are never reported. An interruption leaves the store
    readable, and a rerun completes the cleanup. A job that has been writing for longer than the
    grace period is forced to restart, so that it cannot publish deleted files.
    """
    current_store = open_store(spark, store)
    if not current_store.version or grace_hours < 0:
        raise ValueError(
            "a clean-up needs a store, and a grace period that is not negative"
        )
    cutoff = timestamp_ntz_literal(now - timedelta(hours=grace_hours))
    history = _read_version_history(current_store)
    versions = history.select(
        "version", (col("published_at") >= cutoff).alias("is_recent")
    )
    oldest_version, first_recent_version = compute_metrics(
        versions, "min(version)", "min(if(is_recent, version, NULL))"
    )
    is_due = coalesce(col("unused_since") < cutoff, lit(False))
    marked_files, (max_due_version,) = run_with_metrics(
        _list_files_with_usage(current_store, history, oldest_version).withColumn(
            "is_due", is_due
        ),
        ["max(if(is_due, meant_for, 0))"],
        folders.checkpointed,
    )
    if (max_due_version or 0) > current_store.version:
        Transaction(current_store, now=now).publish()

    all_due = bool_and("is_due").over(Window.partitionBy("folder"))
    targets = marked_files.withColumn(
        "target", when(all_due, col("folder")).otherwise(col("path"))
    )
    due_targets = targets.filter("is_due").select("target").distinct().toLocalIterator()
    remove = partial(folders.remove_if_own, spark)
    while batch := list(islice(due_targets, _DELETE_BATCH_SIZE)):
        run_concurrently(
            spark, [partial(remove, current_store.resolve(row.target)) for row in batch]
        )
    # Delete versions oldest first and without gaps, since the latest is found by binary search.
    for version in range(
        oldest_version,
        first_recent_version - 1 if first_recent_version else current_store.version,
    ):
        if not remove(version_file(current_store.root, version)):
            break

    remaining_files = list_files_on_disk(current_store).select(
        "path", lit(DUE).alias("outcome")
    )
    unused_files = marked_files.filter("unused_since IS NOT NULL").join(
        remaining_files, "path", "left"
    )
    outcome = when(col("is_due"), coalesce("outcome", lit(DELETED))).otherwise(WAITING)
    path = concat(lit(f"{current_store.root}/"), "path")
    report = unused_files.select(
        path.alias("path"), "bytes", "unused_since", outcome.alias("outcome")
    )
    return folders.checkpointed(report)
