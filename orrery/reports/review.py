"""Reports on runs in the review store, including their bodies and ratings.

Bodies and ratings are each pre-aggregated to one row per run before being joined to the run header.
Joining the raw rows would cause fan-out, and a heavily rated run would create a skewed task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, greatest, lit

from orrery.functions.clock import DEFAULT_NOW, age_days
from orrery.functions.text import divide_and_round
from orrery.model import (
    FINAL_BODIES,
    FINAL_RESULTS,
    ITERATION,
    OF_INTEREST,
    PENDING,
    RATINGS,
    REVIEWED_RUNS,
    RUN,
)
from orrery.sources.tables import Source, read_table, read_tables

MIN_INTERESTING_MEAN = 3

_STATUS = "status_avaliacao"


def aggregate_body_metrics(bodies: DataFrame) -> DataFrame:
    """Compute body count, mean mass and total mass per run. Spark prunes unused aggregates."""
    return bodies.groupBy(RUN).agg(
        count("*").alias("qtd_corpos_registrados"),
        avg("massa_corpo").alias("massa_media_corpos"),
        F.sum("massa_corpo").alias("massa_total_sistema"),
    )


def aggregate_rating_metrics(ratings: DataFrame) -> DataFrame:
    """Compute rating count and mean, max and min score per run, without validating scores."""
    return ratings.groupBy(RUN).agg(
        count("*").alias("qtd_avaliacoes"),
        avg("nota_interesse").alias("media_avaliacao"),
        F.max("nota_interesse").alias("melhor_nota"),
        F.min("nota_interesse").alias("pior_nota"),
    )


def with_run_metrics(runs: DataFrame, *figures: DataFrame) -> DataFrame:
    """Left join per-run metrics to ``runs``, filling missing body and rating counts with 0."""
    for metrics in figures:
        runs = runs.join(metrics, RUN, "left")
    count_columns = [
        name
        for name in ("qtd_corpos_registrados", "qtd_avaliacoes")
        if name in runs.columns
    ]
    return runs.fillna(0, count_columns).withColumnRenamed(ITERATION, "iteracao_final")


def _read_evaluated_runs(
    spark: SparkSession, source: Source, run: int | None, fan_out: bool
) -> DataFrame:
    """Read reviewed runs with their final results and all body and rating metrics.

    ``fan_out`` inflates counts and total mass as a row-level join of bodies and ratings would. Use
    it only to reconcile with reports that were built from such a join.
    """
    runs, results, bodies, ratings = read_tables(
        spark, source, REVIEWED_RUNS, FINAL_RESULTS, FINAL_BODIES, RATINGS, run=run
    )
    run_metrics = with_run_metrics(
        runs, results, aggregate_body_metrics(bodies), aggregate_rating_metrics(ratings)
    )
    if not fan_out:
        return run_metrics
    rows_per_body = greatest("qtd_avaliacoes", lit(1))
    rows_per_rating = greatest("qtd_corpos_registrados", lit(1))
    return run_metrics.withColumns(
        {
            "qtd_corpos_registrados": col("qtd_corpos_registrados") * rows_per_body,
            "massa_total_sistema": col("massa_total_sistema") * rows_per_body,
            "qtd_avaliacoes": col("qtd_avaliacoes") * rows_per_rating,
        }
    )


def evaluated_simulations(spark: SparkSession, source: Source) -> DataFrame:
    """List exported runs with their dates, sizes and status."""
    return (
        read_table(spark, source, REVIEWED_RUNS).drop("tempo_interacoes").orderBy(RUN)
    )


def evaluated_overview(
    spark: SparkSession, source: Source, run: int | None = None, fan_out: bool = False
) -> DataFrame:
    """Return each reviewed run's header, final result, body count and rating metrics."""
    return (
        _read_evaluated_runs(spark, source, run, fan_out)
        .select(
            *REVIEWED_RUNS.columns,
            "iteracao_final",
            "tempo_execucao",
            "qtd_corpos_registrados",
            "media_avaliacao",
            "qtd_avaliacoes",
        )
        .orderBy(RUN)
    )


def simulation_statistics(
    spark: SparkSession, source: Source, run: int | None = None, fan_out: bool = False
) -> DataFrame:
    """Return mass and rating statistics for each reviewed run."""
    return _read_evaluated_runs(spark, source, run, fan_out).select(
        *(column for column in REVIEWED_RUNS.columns if column != "tempo_interacoes"),
        "iteracao_final",
        "qtd_corpos_registrados",
        "massa_media_corpos",
        "massa_total_sistema",
        col("media_avaliacao").alias("media_avaliacoes"),
        col("qtd_avaliacoes").alias("total_avaliacoes"),
    )


def rating_statistics(
    spark: SparkSession, source: Source, run: int | None = None
) -> DataFrame:
    """Return the rating count and mean, max and min score for each reviewed run."""
    runs, ratings = read_tables(spark, source, REVIEWED_RUNS, RATINGS, run=run)
    return with_run_metrics(
        runs.drop("data_simulacao"), aggregate_rating_metrics(ratings)
    ).withColumnsRenamed(
        {"qtd_avaliacoes": "num_avaliacoes", "media_avaliacao": "media_notas"}
    )


def simulations_with_status(
    spark: SparkSession,
    source: Source,
    statuses: Sequence[str] = (PENDING, OF_INTEREST),
) -> DataFrame:
    """Filter reviewed runs by status, regardless of their ratings."""
    return read_table(spark, source, REVIEWED_RUNS).filter(
        col(_STATUS).isin(list(statuses))
    )


def scientific_interest(spark: SparkSession, source: Source) -> DataFrame:
    """Return runs of scientific interest whose mean score meets the threshold, highest first."""
    runs, ratings = read_tables(spark, source, REVIEWED_RUNS, RATINGS)
    mean_scores = aggregate_rating_metrics(ratings).select(RUN, "media_avaliacao")
    return (
        runs.filter(col(_STATUS) == OF_INTEREST)
        .join(mean_scores.filter(col("media_avaliacao") >= MIN_INTERESTING_MEAN), RUN)
        .orderBy(desc("media_avaliacao"), RUN)
    )


def pending_review(
    spark: SparkSession, source: Source, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return the review queue: pending runs that have a final result, oldest import first."""
    runs, results, bodies = read_tables(
        spark, source, REVIEWED_RUNS, FINAL_RESULTS, FINAL_BODIES
    )
    pending_runs = runs.filter(col(_STATUS) == PENDING).join(results, RUN)
    return (
        with_run_metrics(pending_runs, aggregate_body_metrics(bodies))
        .select(
            *REVIEWED_RUNS.columns,
            "iteracao_final",
            "qtd_corpos_registrados",
            age_days(now, "data_importacao").alias("dias_desde_importacao"),
        )
        .orderBy("data_importacao", RUN)
    )


def review_status_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the run count, mean final body count and import time range for each review status."""
    total_bodies = F.sum(col("qtd_corpos_finais").cast("decimal(19,0)"))
    return (
        read_table(spark, source, REVIEWED_RUNS)
        .groupBy(_STATUS)
        .agg(
            count("*").alias("quantidade"),
            divide_and_round(total_bodies, count("*"))
            .cast("decimal(22,2)")
            .alias("media_corpos"),
            F.min("data_importacao").alias("mais_antiga"),
            F.max("data_importacao").alias("mais_recente"),
        )
    )


def top_by_final_bodies(
    spark: SparkSession, source: Source, limit: int = 10
) -> DataFrame:
    """Return the reviewed runs with the highest final body counts."""
    return (
        read_table(spark, source, REVIEWED_RUNS)
        .select(RUN, "qtd_corpos_finais", "num_interacoes", _STATUS, "data_importacao")
        .orderBy(desc("qtd_corpos_finais"), RUN)
        .limit(limit)
    )
