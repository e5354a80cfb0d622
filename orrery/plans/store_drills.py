"""Store maintenance scenarios that run the regular jobs on scratch stores and report the results."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from orrery.functions.clock import DEFAULT_NOW
from orrery.model import (
    BODIES,
    LOAD_RECORDS,
    REQUESTS,
    REVIEW_STORE_TABLES,
    RUN,
    RUN_STORE_TABLES,
    RUN_SUMMARY,
    RUNS,
    SNAPSHOT,
    SNAPSHOTS,
    Table,
)
from orrery.operators.changes import union_all
from orrery.operators.files import estimate_file_count
from orrery.operators.groups import rows_per_key
from orrery.operators.ordering import split_into_batches
from orrery.plans.arranging import choose_range_size, lay_out, summarise
from orrery.plans.cascades import delete_requested
from orrery.plans.loading import NEW_BODY, NEW_SNAPSHOT, load_calls, has_record_type
from orrery.plans.publishing import fill_store, input_files, publish
from orrery.plans.purge import REMOVED, purge
from orrery.plans.reclaim import GRACE_HOURS, clean_up, list_files_on_disk
from orrery.plans.repairs import repair
from orrery.reports.snapshots import with_run_date
from orrery.sources.folders import checkpointed, exists, create_scratch_folder
from orrery.sources.layout import HIGHEST_KEY, LOWEST_KEY, RUN_RANGE_COLUMN
from orrery.sources.store import (
    Transaction,
    Store,
    open_store,
    standalone_table_path,
    create_scratch_store,
)
from orrery.sources.tables import read_validated_input, read_tables

DELIVERIES = 3
LEAST_BUCKETS = 8

# The aggregate to compute per run for each view.
_VIEW_VALUES = {
    "vw_corpos_completo": "count(*)",
    "vw_estatisticas_simulacao": "max(ultima_iteracao)",
    "vw_simulacoes_completas": "max(qtd_avaliacoes)",
    "vw_simulacoes_interesse_cientifico": "max(media_avaliacao)",
    "vw_simulacoes_pendentes": "max(qtd_corpos_registrados)",
}


def _read_late_records(spark: SparkSession, folder: str) -> DataFrame:
    records = read_validated_input(
        spark, standalone_table_path(folder, LOAD_RECORDS), LOAD_RECORDS
    )
    return records.filter(has_record_type(NEW_SNAPSHOT, NEW_BODY))


def _with_phase(phase: str, df: DataFrame) -> DataFrame:
    return df.select(lit(phase).alias("phase"), "*")


def maintain_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's stored summary initially and after the load, delete and repair phases."""
    root = create_scratch_store(spark, folder, RUN_STORE_TABLES)
    jobs = {
        "initial": partial(summarise, spark, root),
        "loaded": partial(load_calls, _read_late_records(spark, folder), root),
        "deleted": partial(
            delete_requested, spark, standalone_table_path(folder, REQUESTS), root
        ),
        "repaired": partial(repair, spark, root, create_scratch_folder(spark)),
    }
    phase_results = []
    for phase, job in jobs.items():
        job()
        phase_results.append(
            _with_phase(phase, open_store(spark, root).read(RUN_SUMMARY))
        )
    return union_all(phase_results).drop("invalid_masses", "invalid_densities")


def live_views(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Run the same per-run query over the views after the publish, load and purge phases."""
    root = create_scratch_folder(spark)
    stores = f"{root}/run", f"{root}/review"
    query = " UNION ALL ".join(
        f"SELECT '{view}' AS view_name, {RUN}, double({aggregate}) AS value FROM {view} GROUP BY {RUN}"
        for view, aggregate in _VIEW_VALUES.items()
    )
    jobs = {
        "published": partial(publish, spark, folder, *stores, now),
        "loaded": partial(load_calls, _read_late_records(spark, folder), stores[0]),
        "purged": partial(purge, spark, stores[1], now),
    }
    phase_results = []
    for phase, job in jobs.items():
        job()
        phase_results.append(_with_phase(phase, spark.sql(query)))
    return union_all(phase_results)


def _with_ranges(store: Store, table: Table, since: int) -> DataFrame:
    """Return each row's run, range partition, and whether it was written after version ``since``."""
    path_expr = "_metadata.file_path" if store.holds(table) else "string(NULL)"
    path_pattern = f"/([0-9]+)-[0-9a-f]+/{RUN_RANGE_COLUMN}=(-?[0-9]+)/[^/]+$"
    return store.read(table).selectExpr(
        RUN,
        f"CAST(regexp_extract({path_expr}, '{path_pattern}', 2) AS decimal(19, 0)) AS {RUN_RANGE_COLUMN}",
        f"bigint(regexp_extract({path_expr}, '{path_pattern}', 1)) > {since} AS is_new",
    )


def partition_run_store(
    spark: SparkSession, folder: str, runs_per_range: int = 0
) -> DataFrame:
    """Range-partition the store, load batches of mixed runs, and return each run's range and counts.

    If ``runs_per_range`` is not set, the range size is derived from the tables.
    """
    root = create_scratch_store(spark, folder, RUN_STORE_TABLES)
    range_size = runs_per_range or choose_range_size(open_store(spark, root))
    lay_out(spark, root, range_size)
    partitioned_version = open_store(spark, root).version
    for batch in split_into_batches(
        _read_late_records(spark, folder), col("id_carga"), DELIVERIES
    ):
        load_calls(batch, root)
    store = open_store(spark, root)
    tables = {"snapshots": SNAPSHOTS, "bodies": BODIES}
    frames_to_count = {
        name: _with_ranges(store, table, partitioned_version)
        for name, table in tables.items()
    }
    frames_to_count |= {
        f"new_{name}": df.filter("is_new") for name, df in frames_to_count.items()
    }
    return rows_per_key(frames_to_count, RUN, RUN_RANGE_COLUMN).selectExpr(
        RUN,
        f"bigint(greatest({RUN_RANGE_COLUMN} * {range_size}, {LOWEST_KEY})) AS range_first",
        f"bigint(least({RUN_RANGE_COLUMN} * {range_size} + {range_size - 1}, {HIGHEST_KEY})) AS range_last",
        *frames_to_count,
    )


def bucket_run_store(spark: SparkSession, folder: str, buckets: int = 0) -> DataFrame:
    """Return each snapshot's body count and maximum speed from a bucketed store after a load.

    Neither the join nor the aggregation shuffles the bodies table. If ``buckets`` is not set, each
    bucket holds about one file's worth of data.
    """
    root = create_scratch_store(spark, folder, RUN_STORE_TABLES)
    file_count = estimate_file_count(spark, open_store(spark, root).locations(BODIES))
    lay_out(spark, root, buckets=buckets or max(LEAST_BUCKETS, file_count))
    load_calls(_read_late_records(spark, folder), root)
    bodies = with_run_date(*read_tables(spark, root, BODIES, SNAPSHOTS, RUNS))
    return bodies.groupBy(*SNAPSHOT, "data_simulacao").agg(
        count("*").alias("bodies"), F.max("velocidade_total").alias("top_speed")
    )


def _row_count_metrics(metric_name: str, tables: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        df.selectExpr(
            f"'{name}' AS table_name", f"'{metric_name}' AS figure", "1L AS amount"
        )
        for name, df in tables.items()
    )


def _disk_usage_metrics(metric_name: str, store: Store) -> DataFrame:
    table_name_expr = "substring_index(path, '/', 1) AS table_name"
    return list_files_on_disk(store).selectExpr(
        table_name_expr, f"'{metric_name}' AS figure", "bytes AS amount"
    )


def _read_rows_on_disk(store: Store, table: Table) -> DataFrame:
    folder = f"{store.root}/{table.name}"
    reader = store.spark.read.schema(table.schema)
    folder_exists = exists(store.spark, folder)
    return (
        reader.parquet(folder, recursiveFileLookup=True)
        if folder_exists
        else store.read(table)
    )


def _sum_and_checkpoint(*figures: DataFrame) -> DataFrame:
    return checkpointed(
        union_all(figures).groupBy("table_name", "figure").sum("amount")
    )


def reclaim_purged_space(
    spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Report rows and bytes per table of a review store copy across a purge and two cleanups.

    The first cleanup runs an hour after the purge, when a reader of the pre-purge version must
    still see all rows. The second runs an hour after the grace period ends.
    """
    setup = Transaction(open_store(spark, create_scratch_folder(spark)), now=now)
    store_before = fill_store(
        setup, REVIEW_STORE_TABLES, input_files(spark, folder, REVIEW_STORE_TABLES)
    ).publish()
    tables = REMOVED.values()
    initial_metrics = _row_count_metrics(
        "earlier_reader_rows", store_before.frames(tables)
    )
    initial_metrics = initial_metrics.union(
        _disk_usage_metrics("bytes_before", store_before)
    )
    count_columns = (col(name).alias(table.name) for name, table in REMOVED.items())
    removed_counts = (
        purge(spark, store_before.root, now)
        .select(*count_columns)
        .melt([], None, "table_name", "amount")
    )
    clean_up(spark, store_before.root, now + timedelta(hours=1))
    initial_metrics = _sum_and_checkpoint(
        initial_metrics, removed_counts.withColumn("figure", lit("rows_removed"))
    )
    clean_up(spark, store_before.root, now + timedelta(hours=GRACE_HOURS + 1))
    store_after = open_store(spark, store_before.root)
    final_metrics = _sum_and_checkpoint(
        _row_count_metrics("rows_left", store_after.frames(tables)),
        _row_count_metrics(
            "rows_on_disk",
            {table.name: _read_rows_on_disk(store_after, table) for table in tables},
        ),
        _disk_usage_metrics("bytes_after", store_after),
    )
    row_metric_names = [
        "rows_removed",
        "earlier_reader_rows",
        "rows_left",
        "rows_on_disk",
    ]
    metrics_by_table = initial_metrics.union(final_metrics).groupBy("table_name")
    report = metrics_by_table.pivot(
        "figure", [*row_metric_names, "bytes_before", "bytes_after"]
    ).sum()
    return report.filter("rows_removed IS NOT NULL").fillna(0)
