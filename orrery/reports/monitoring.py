"""Summary metrics for both stores, used for dashboards and capacity planning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    xxhash64,
)

from orrery.functions.clock import DEFAULT_NOW, RETENTION_DAYS, parse_run_date
from orrery.functions.mechanics import distance_from_origin, speed
from orrery.functions.text import collation_key, divide_and_round
from orrery.model import (
    BODIES,
    FINAL_BODIES,
    LEDGER,
    MIN_FINAL_BODIES,
    OF_INTEREST,
    PENDING,
    RATINGS,
    REVIEW_STORE_TABLES,
    REVIEWED_RUNS,
    RUN,
    RUN_STORE_TABLES,
    RUNS,
    SNAPSHOT,
    SNAPSHOTS,
    SUCCESS,
)
from orrery.operators.changes import union_all
from orrery.operators.files import SMALL_FILE_BYTES, list_data_files
from orrery.operators.groups import rows_per_key
from orrery.operators.states import count_final_bodies
from orrery.reports.retention import is_expired
from orrery.sources.layout import read_paths
from orrery.sources.store import table_locations
from orrery.sources.tables import Source, read_table, read_tables

# Maps display labels to metric columns for each report.
METRIC_SHEETS = {
    "retention": {
        "Total Simulações": "runs",
        "Simulações Antigas (>7 dias)": "old",
        "Total Corpos": "bodies",
        "Total Avaliações": "ratings",
    },
    "export": {
        "Total Simulações Exportadas": "runs",
        "Total Corpos Finais": "bodies",
        "Total Avaliações": "ratings",
        "Simulações Pendentes": "pending",
    },
    "review": {
        "Total Simulações": "runs",
        "Simulações Pendentes": "pending",
        "Interesse Científico": "of_interest",
        "Total Corpos": "bodies",
        "Total Avaliações": "ratings",
    },
}
DASHBOARD = {
    "Gerador: Total Simulações": "runs",
    "Gerador: Exportações Sucesso": "successes",
    "Avaliador: Total Simulações": "reviewed",
    "Avaliador: Interesse Científico": "of_interest",
}

# Rank error of 1 in 4,000, and a standard error of 0.6% for distinct counts.
QUANTILE_ACCURACY = 4000
SKETCH_BITS = 15


def _metric_rows(
    column_by_label: Mapping[str, str], *leading_columns: Column
) -> list[Column]:
    return [
        struct(
            *leading_columns, lit(label).alias("metrica"), col(column).alias("valor")
        )
        for label, column in column_by_label.items()
    ]


def system_dashboard(spark: SparkSession, source: Source) -> DataFrame:
    """Return the four summary metrics across both stores."""
    runs, ledger, reviewed_runs = read_tables(
        spark, source, RUNS, LEDGER, REVIEWED_RUNS
    )
    metrics = rows_per_key(
        {
            "runs": runs,
            "successes": ledger.filter(col("status_exportacao") == SUCCESS),
            "reviewed": reviewed_runs,
            "of_interest": reviewed_runs.filter(col("status_avaliacao") == OF_INTEREST),
        }
    )
    return metrics.select(inline(array(_metric_rows(DASHBOARD))))


def review_store_metrics(
    spark: SparkSession,
    source: Source,
    now: datetime = DEFAULT_NOW,
    sheets: Sequence[str] = tuple(METRIC_SHEETS),
) -> DataFrame:
    """Return the retention, export and review metrics for the review store."""
    runs, bodies, ratings = read_tables(
        spark, source, REVIEWED_RUNS, FINAL_BODIES, RATINGS
    )
    metrics = rows_per_key(
        {
            "runs": runs,
            "old": runs.filter(is_expired(now, RETENTION_DAYS)),
            "pending": runs.filter(col("status_avaliacao") == PENDING),
            "of_interest": runs.filter(col("status_avaliacao") == OF_INTEREST),
            "bodies": bodies,
            "ratings": ratings,
        }
    )
    rows = [
        row
        for report in sheets
        for row in _metric_rows(METRIC_SHEETS[report], lit(report).alias("report"))
    ]
    return metrics.select(inline(array(rows)))


def storage_report(
    spark: SparkSession, folder: str, small_file_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Return row count, size and fragmentation per table and store, from file listings and footers."""
    store_by_table = {
        **dict.fromkeys(RUN_STORE_TABLES, "run"),
        **dict.fromkeys(REVIEW_STORE_TABLES, "review"),
    }
    table_stats = []
    for (table, store), paths in zip(
        store_by_table.items(), table_locations(spark, folder, *store_by_table)
    ):
        labels = [f"'{store}' AS store", f"'{table.name}' AS name"]
        table_df = read_paths(spark, table, paths)
        files_df = list_data_files(spark, paths)
        table_stats.append(
            table_df.selectExpr(*labels, "count(*) AS rows", "bigint(NULL) AS length")
        )
        table_stats.append(files_df.selectExpr(*labels, "0L AS rows", "length"))
    size_mb = divide_and_round(coalesce(F.sum("length"), lit(0)), lit(1 << 20))
    return (
        union_all(table_stats)
        .withColumn("table_name", explode(array("name", lit("TOTAL"))))
        .groupBy("store", "table_name")
        .agg(
            F.sum("rows").alias("row_count"),
            size_mb.cast("decimal(18,2)").alias("size_mb"),
            count("length").alias("files"),
            count_if(col("length") < small_file_bytes).alias("small_files"),
        )
        .orderBy(desc("size_mb"), desc("row_count"), "store", "table_name")
    )


def daily_run_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count runs per day at each funnel stage, from creation through export to scientific interest.

    Runs with an unparseable date are grouped under a null day.
    """
    runs, snapshots, bodies, reviewed_runs, ratings = read_tables(
        spark, source, RUNS, SNAPSHOTS, BODIES, REVIEWED_RUNS, RATINGS
    )
    return (
        runs.select(
            RUN, parse_run_date(col("data_simulacao")).cast("date").alias("run_day")
        )
        .join(count_final_bodies(snapshots, bodies), RUN, "left")
        .join(
            reviewed_runs.select(RUN, "status_avaliacao", lit(1).alias("in_review")),
            RUN,
            "left",
        )
        .join(ratings.select(RUN).distinct().withColumn("rated", lit(1)), RUN, "left")
        .groupBy("run_day")
        .agg(
            count("*").alias("runs"),
            count("ultima_iteracao").alias("with_snapshots"),
            count_if(col("qtd_corpos_finais") >= MIN_FINAL_BODIES).alias(
                "with_three_bodies"
            ),
            count("in_review").alias("in_review"),
            count("rated").alias("rated"),
            count_if(col("status_avaliacao") == OF_INTEREST).alias("of_interest"),
        )
    )


def _limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count based on cluster size, since one task merges all partial sketches."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.coalesce(
        max(shuffle_partitions, 2 * spark.sparkContext.defaultParallelism)
    )


def approx_body_quantiles(
    spark: SparkSession, source: Source, percents: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate quantiles of mass, density, distance and speed over all body states in one scan."""
    measures = {
        "mass": col("massa_corpo"),
        "density": col("densidade_corpo"),
        "distance": distance_from_origin(),
        "speed": speed(),
    }
    probabilities = [percent / 100 for percent in percents]
    quantiles = _limit_sketch_partitions(read_table(spark, source, BODIES)).agg(
        count("*").alias("states"),
        *(
            percentile_approx(expr, probabilities, QUANTILE_ACCURACY).alias(name)
            for name, expr in measures.items()
        ),
    )
    return (
        quantiles.unpivot("states", list(measures), "measure", "values")
        .select("measure", "states", posexplode("values").alias("index", "value"))
        .withColumn("percent", lit(list(percents))[col("index")])
        .select("measure", "percent", "states", "value")
    )


def approx_distinct_bodies(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct snapshot and body counts in the fact table, per export status and overall.

    Body states are reduced to one row per snapshot and per body before the join with the ledger.
    """
    bodies, ledger = read_tables(spark, source, BODIES, LEDGER)
    snapshots = bodies.groupBy(RUN, xxhash64(*SNAPSHOT).alias("snapshots")).count()
    body_names = bodies.select(RUN, "nome_corpo").distinct()
    hashed_keys = snapshots.unionByName(
        body_names.select(
            RUN, xxhash64(RUN, collation_key("nome_corpo")).alias("bodies")
        ),
        allowMissingColumns=True,
    )
    sketch_columns = ("snapshots", "bodies")
    sketches_by_status = (
        _limit_sketch_partitions(hashed_keys.join(ledger, RUN, "left"))
        .groupBy("status_exportacao")
        .agg(
            F.sum("count").alias("states"),
            *(hll_sketch_agg(name, SKETCH_BITS).alias(name) for name in sketch_columns),
        )
    )
    status = explode(array(coalesce("status_exportacao", lit("NONE")), lit("ALL")))
    return (
        sketches_by_status.withColumn("status", status)
        .groupBy("status")
        .agg(
            F.sum("states").alias("states"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_columns
            ),
        )
    )
