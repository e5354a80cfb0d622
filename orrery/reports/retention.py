"""Retention reports: purge previews and purge history."""

from __future__ import annotations

from collections.abc import Sequence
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
    greatest,
    inline,
    lit,
    struct,
    when,
)

from orrery.functions.clock import (
    DEFAULT_NOW,
    RETENTION_DAYS,
    age_days,
    retention_cutoff,
)
from orrery.model import (
    FINAL_BODIES,
    FINAL_RESULTS,
    IN_ANALYSIS,
    OF_INTEREST,
    PURGE_LOG,
    RATINGS,
    REVIEWED_RUNS,
    RUN,
)
from orrery.reports.review import (
    aggregate_body_metrics,
    aggregate_rating_metrics,
    with_run_metrics,
)
from orrery.sources.tables import Source, read_table, read_tables

PROTECTED_STATUSES = (IN_ANALYSIS, OF_INTEREST)
DEFAULT_HISTORY_ROWS = 30


def is_expired(now: datetime, days: int, protect: bool = False) -> Column:
    """Return a predicate matching runs imported strictly more than ``days`` days ago.

    With ``protect``, runs in analysis, of scientific interest or with a null status never expire.
    """
    is_before_cutoff = col("data_importacao") < retention_cutoff(now, days)
    return (
        is_before_cutoff & ~col("status_avaliacao").isin(*PROTECTED_STATUSES)
        if protect
        else is_before_cutoff
    )


def _with_age(runs: DataFrame, now: datetime) -> DataFrame:
    return runs.select(
        RUN,
        "data_simulacao",
        "data_importacao",
        age_days(now, "data_importacao").alias("dias_desde_importacao"),
        "qtd_corpos_finais",
        "status_avaliacao",
    )


def _sum_or_zero(column: Column) -> Column:
    return coalesce(F.sum(column), lit(0))


def expired_simulations(
    spark: SparkSession,
    source: Source,
    now: datetime = DEFAULT_NOW,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Return expired runs, flagging those that a purge with protection enabled would retain."""
    expired_runs = read_table(spark, source, REVIEWED_RUNS).filter(
        is_expired(now, days)
    )
    is_protected = ~is_expired(now, days, protect=True).eqNullSafe(True)
    return expired_runs.select(
        RUN, "data_importacao", "status_avaliacao", is_protected.alias("protected")
    )


def retention_preview(
    spark: SparkSession,
    source: Source,
    now: datetime = DEFAULT_NOW,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Return the runs a purge would delete, oldest first, with their rating and body counts."""
    runs, bodies, ratings = read_tables(
        spark, source, REVIEWED_RUNS, FINAL_BODIES, RATINGS
    )
    expired_runs = _with_age(runs.filter(is_expired(now, days)), now)
    body_count = col("qtd_corpos_registrados").alias("qtd_corpos")
    return (
        with_run_metrics(
            expired_runs,
            aggregate_rating_metrics(ratings),
            aggregate_body_metrics(bodies),
        )
        .select(*expired_runs.columns, "qtd_avaliacoes", body_count)
        .orderBy("data_importacao", RUN)
    )


def retention_preview_totals(
    spark: SparkSession,
    source: Source,
    now: datetime = DEFAULT_NOW,
    periods: Sequence[int] = (3, 7, 14, 30),
) -> DataFrame:
    """Count the records a purge would delete for each retention period, in a single pass."""
    runs, bodies, ratings = read_tables(
        spark, source, REVIEWED_RUNS, FINAL_BODIES, RATINGS
    )

    def build_period_totals(days: int) -> Column:
        expired = is_expired(now, days)
        return struct(
            lit(days).alias("dias_retencao"),
            retention_cutoff(now, days).alias("data_limite"),
            count_if(expired).alias("total_simulacoes"),
            _sum_or_zero(when(expired, col("qtd_corpos_registrados"))).alias(
                "total_corpos"
            ),
            _sum_or_zero(when(expired, col("qtd_avaliacoes"))).alias(
                "total_avaliacoes"
            ),
        )

    purge_candidates = runs.filter(is_expired(now, min(periods)))
    run_metrics = with_run_metrics(
        purge_candidates,
        aggregate_body_metrics(bodies),
        aggregate_rating_metrics(ratings),
    )
    return run_metrics.agg(
        array(*map(build_period_totals, periods)).alias("rows")
    ).select(inline("rows"))


def retention_preview_protected(
    spark: SparkSession,
    source: Source,
    now: datetime = DEFAULT_NOW,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Return the totals for a purge with protection enabled.

    The body total is the row count of a left join from runs to results to bodies, so a run with
    no result or no bodies still counts as one row.
    """
    runs, results, bodies = read_tables(
        spark, source, REVIEWED_RUNS, FINAL_RESULTS, FINAL_BODIES
    )
    expired_runs = runs.filter(is_expired(now, days, protect=True))
    result_body_count = when(
        col("iteracao_final").isNotNull(), col("qtd_corpos_registrados")
    )
    return with_run_metrics(expired_runs, results, aggregate_body_metrics(bodies)).agg(
        count("*").alias("total_simulacoes"),
        count("iteracao_final").alias("total_resultados"),
        _sum_or_zero(greatest(result_body_count, lit(1))).alias("total_corpos"),
    )


def oldest_imports(
    spark: SparkSession, source: Source, now: datetime = DEFAULT_NOW, limit: int = 10
) -> DataFrame:
    """Return the oldest runs in the review store by import time."""
    runs = _with_age(read_table(spark, source, REVIEWED_RUNS), now)
    return runs.orderBy("data_importacao", RUN).limit(limit)


def cleanup_history(
    spark: SparkSession,
    source: Source,
    now: datetime = DEFAULT_NOW,
    limit: int | None = None,
) -> DataFrame:
    """Return the latest purges with their cutoff ages. ``limit`` falls back to 30 unless positive."""
    return (
        read_table(spark, source, PURGE_LOG)
        .withColumn("dias_limite", age_days(now, "data_limite_remocao"))
        .orderBy(desc("data_limpeza"), desc("id_log"))
        .limit(limit if limit and limit > 0 else DEFAULT_HISTORY_ROWS)
    )
