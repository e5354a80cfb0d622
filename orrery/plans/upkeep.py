"""Table maintenance: compact fragmented tables, archive exported runs and backfill derived columns."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from orrery.functions.clock import (
    DEFAULT_NOW,
    RETENTION_DAYS,
    timestamp_ntz_literal,
    retention_cutoff,
)
from orrery.functions.mechanics import angular_momentum, kinetic_energy
from orrery.functions.rules import first_match
from orrery.model import (
    ARCHIVE_TABLE_BY_SOURCE,
    ARCHIVED_BODIES,
    ARCHIVED_RUNS,
    ARCHIVED_SNAPSHOTS,
    BODIES,
    FINAL_BODIES,
    LEDGER,
    RESTORE_REQUESTS,
    REVIEW_STORE_TABLES,
    RUN,
    RUN_STORE_TABLES,
    RUNS,
    SNAPSHOTS,
    SUCCESS,
    Table,
)
from orrery.operators import files
from orrery.operators.changes import update_where
from orrery.operators.groups import rows_per_key
from orrery.operators.lookup import Lookup
from orrery.session import run_concurrently
from orrery.sources.folders import create_scratch_folder
from orrery.sources.layout import read_paths
from orrery.sources.store import (
    Transaction,
    Store,
    open_store,
    standalone_table_path,
    create_scratch_store,
)
from orrery.sources.tables import read_validated_input

# A value this large was clamped to the range of a 32-bit float when it was first stored.
_FLOAT_LIMIT = 3.4e38


def compact_table(
    store: Store,
    table: Table,
    file_bytes: int = files.TARGET_FILE_BYTES,
    small_only: bool = False,
) -> Store:
    """Compact a table into large files sorted by run and iteration, without changing its data.

    With ``small_only``, only small files are rewritten, so routine compaction processes just the
    data appended since the last one. Readers use the old files until the new ones are committed.
    """
    spark = store.spark
    retained_paths = []
    paths = store.locations(table)
    if small_only:
        # This collects one row per file, like the listing Spark already holds to plan a scan.
        file_sizes = files.list_data_files(spark, paths).collect()
        retained_paths = [
            path for path, size in file_sizes if size >= files.SMALL_FILE_BYTES
        ]
        paths = [path for path, size in file_sizes if size < files.SMALL_FILE_BYTES]
    if not paths:
        return store
    df = read_paths(spark, table, paths)
    num_files = files.estimate_sorted_file_count(spark, table, paths, file_bytes)
    if num_files > 1 and num_files >= (num_input_files := len(df.inputFiles())):
        # Reducing the file count takes priority over keeping each task's sort small.
        num_files = max(
            num_input_files - 1, files.estimate_file_count(spark, paths, file_bytes)
        )
    df = files.repartition_by_layout(df, table, num_files)
    txn = Transaction(store, summary_is_current=True)
    return txn.keep_only(table, retained_paths).append(table, df).publish()


def superseded_files(spark: SparkSession, store: str) -> DataFrame:
    """Return the path and size of each data file not referenced by the store's latest version.

    Existing readers and running jobs may still need these files; ``plans.reclaim`` determines
    which are safe to delete.
    """
    latest_store = open_store(spark, store)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    all_files = reader.option("pathGlobFilter", "*.parquet").load(latest_store.root)
    referenced_files = files.list_data_files(spark, latest_store.all_locations())
    return all_files.select("path", "length").join(
        referenced_files, "path", "left_anti"
    )


def _move_run_rows(
    change: Transaction, runs: Lookup, origin: Table, to: Table, under: str | None
) -> DataFrame:
    moved_rows = runs.matching(files.rewrite_touched(change, origin, runs, runs.others))
    change.append(to, moved_rows, under)
    return moved_rows


def archive_settled(
    spark: SparkSession,
    run_store: str,
    archive: str,
    now: datetime,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Archive the snapshots and bodies of runs exported more than ``days`` days ago.

    The archive tables belong to the run store, although their files live under ``archive``. The
    delete from the live table and the append to the archive therefore commit atomically, so an
    interruption cannot lose or duplicate rows. Returns the number of rows moved per run.
    """
    store = open_store(spark, run_store)
    old_exports = store.read(LEDGER).filter(
        (col("status_exportacao") == SUCCESS)
        & (col("data_ultima_tentativa") < retention_cutoff(now, days))
    )
    eligible_runs = Lookup(
        old_exports.join(store.read(RUNS), RUN, "left_semi").select(RUN), [RUN]
    )
    txn = Transaction(store, now=now, summary_is_current=True)
    tasks = [
        partial(_move_run_rows, txn, eligible_runs, *pair, archive)
        for pair in ARCHIVE_TABLE_BY_SOURCE.items()
    ]
    moved_rows = dict(zip(("snapshots", "bodies"), run_concurrently(spark, tasks)))
    newly_archived = eligible_runs.rows.join(
        store.read(ARCHIVED_RUNS), RUN, "left_anti"
    )
    if eligible_runs.size:
        txn.append(
            ARCHIVED_RUNS,
            newly_archived.withColumn("archived_at", timestamp_ntz_literal(now)),
        ).publish()
    return eligible_runs.rows.join(rows_per_key(moved_rows, RUN), RUN, "left").fillna(
        0, list(moved_rows)
    )


def restore_archived(spark: SparkSession, run_store: str, runs: DataFrame) -> DataFrame:
    """Move the given runs from the archive back to the live tables and return those restored."""
    store = open_store(spark, run_store)
    runs_to_restore = Lookup(
        store.read(ARCHIVED_RUNS).join(runs, RUN, "left_semi").select(RUN), [RUN]
    )
    if runs_to_restore.size:
        txn = Transaction(store, summary_is_current=True)
        for live_table, archive_table in ARCHIVE_TABLE_BY_SOURCE.items():
            _move_run_rows(txn, runs_to_restore, archive_table, live_table, None)
        txn.replace(
            ARCHIVED_RUNS, runs_to_restore.others(store.read(ARCHIVED_RUNS))
        ).publish()
    return runs_to_restore.rows


def restore_requested(spark: SparkSession, requests: str, run_store: str) -> DataFrame:
    """Restore the archived runs listed in the ``requests`` folder. This operation is idempotent.

    Returns each archived or requested run with its ``outcome`` and its live and archived row
    counts after the restore.
    """
    requested_runs = (
        read_validated_input(spark, requests, RESTORE_REQUESTS)
        .select(RUN)
        .dropna()
        .distinct()
    )
    restored_runs = restore_archived(spark, run_store, requested_runs)
    store = open_store(spark, run_store)
    data_tables = {
        "live_snapshots": store.read(SNAPSHOTS),
        "live_bodies": store.read(BODIES),
        "archived_snapshots": store.read(ARCHIVED_SNAPSHOTS),
        "archived_bodies": store.read(ARCHIVED_BODIES),
    }
    run_sets = {
        "asked": requested_runs,
        "restored": restored_runs,
        "known": store.read(RUNS),
        "archived": store.read(ARCHIVED_RUNS),
    }
    outcome = first_match(
        [
            ("NOT_FOUND", col("known") == 0),
            ("RESTORED", col("restored") > 0),
            ("STILL_ARCHIVED", col("archived") > 0),
        ]
    ).otherwise("NOT_ARCHIVED")
    counts_per_run = rows_per_key(data_tables | run_sets, RUN).filter(
        "asked > 0 OR archived > 0"
    )
    return counts_per_run.select(RUN, outcome.alias("outcome"), *data_tables)


def _is_placeholder(column: str) -> Column:
    value = col(column)
    return value.isNull() | (value == 0) | (F.abs(value) >= _FLOAT_LIMIT)


def backfill_physics(spark: SparkSession, review_store: str) -> DataFrame:
    """Backfill null, zero or clamped energy and angular momentum values for exported bodies.

    Returns both values for every body after the update.
    """
    store = open_store(spark, review_store)
    formulas = {
        "energia_total": kinetic_energy(),
        "momento_angular": angular_momentum(),
    }
    bodies = store.read(FINAL_BODIES)
    for column, formula in formulas.items():
        bodies = update_where(bodies, _is_placeholder(column), {column: formula})
    updated_store = Transaction(store).replace(FINAL_BODIES, bodies).publish()
    return updated_store.read(FINAL_BODIES).select("id_corpo", RUN, *formulas)


def archive_old_runs(
    spark: SparkSession,
    folder: str,
    now: datetime = DEFAULT_NOW,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Dry-run archiving and return the number of snapshots and bodies moved per eligible run."""
    root = create_scratch_store(spark, folder, RUN_STORE_TABLES)
    return archive_settled(spark, root, create_scratch_folder(spark), now, days)


def restore_archived_runs(
    spark: SparkSession,
    folder: str,
    now: datetime = DEFAULT_NOW,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Dry-run archiving, then the restore requests, and return each run's outcome and row counts."""
    root = create_scratch_store(spark, folder, RUN_STORE_TABLES)
    archive_settled(spark, root, create_scratch_folder(spark), now, days)
    return restore_requested(
        spark, standalone_table_path(folder, RESTORE_REQUESTS), root
    )


def backfill_final_physics(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the backfill and return the energy and angular momentum of every exported body."""
    return backfill_physics(
        spark, create_scratch_store(spark, folder, REVIEW_STORE_TABLES)
    )
