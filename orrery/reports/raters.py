"""Reports on run rating history and inter-rater agreement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    max_by,
    min_by,
    when,
)

from orrery.functions.rules import has_valid_score, rating_status
from orrery.functions.text import collation_key
from orrery.model import PENDING, RATINGS, RUN
from orrery.operators.groups import build_block_pairs, member_pairs
from orrery.operators.ordering import with_preceding
from orrery.sources.folders import checkpointed
from orrery.sources.tables import Source, read_table

RATERS_PER_BLOCK = 256


def with_raters(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid ratings with a ``rater`` ID, and a lookup table from ID to ``name``.

    Rater names are matched ignoring case and accents. Each rater's ID and name are taken from
    their first valid rating.
    """
    valid_ratings = ratings.filter(has_valid_score()).withColumn(
        "spelling", collation_key("avaliador")
    )
    raters = checkpointed(
        valid_ratings.groupBy("spelling").agg(
            F.min("id_avaliacao").alias("rater"),
            min_by("avaliador", "id_avaliacao").alias("name"),
        )
    )
    keyed_ratings = valid_ratings.join(raters, "spelling").select(
        "id_avaliacao", RUN, "rater", "nota_interesse"
    )
    return keyed_ratings, raters.drop("spelling")


def review_status_timeline(
    spark: SparkSession, source: Source, run: int | None = None
) -> DataFrame:
    """Return the run's status before and after each valid rating, with the running mean score."""
    ratings = (
        read_table(spark, source, RATINGS, run)
        .filter(has_valid_score())
        .selectExpr(
            "id_avaliacao",
            RUN,
            "nota_interesse AS score",
            "score AS total",
            "1 AS count",
        )
    )
    history = with_preceding(
        ratings, [RUN], "id_avaliacao", sums=["total", "count"], lasts=["score"]
    )
    previous_score = col("preceding_score")
    status_before = when(previous_score.isNull(), PENDING).otherwise(
        rating_status(previous_score)
    )
    running_mean = (col("preceding_total") + col("score")) / (
        col("preceding_count") + 1
    )
    return history.select(
        "id_avaliacao",
        RUN,
        status_before.alias("status_before"),
        rating_status(col("score")).alias("status_after"),
        coalesce(running_mean, "score").alias("running_mean"),
    )


def reviewer_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the latest scores of each pair of raters on the runs they both rated.

    Every pair of raters in a run is needed, so pairs are aggregated as they are generated. Runs
    with many raters are split into blocks to spread pair generation across tasks.
    """
    ratings, raters = with_raters(read_table(spark, source, RATINGS))
    latest_scores = checkpointed(
        ratings.groupBy(RUN, "rater").agg(
            max_by("nota_interesse", "id_avaliacao").alias("score")
        )
    )
    agreement = (
        build_block_pairs(latest_scores, [RUN], "rater", RATERS_PER_BLOCK)
        .transform(member_pairs, "rater")
        .groupBy(
            least("a.rater", "b.rater").alias("first"),
            greatest("a.rater", "b.rater").alias("second"),
        )
        .agg(
            count("*").alias("common_runs"),
            count_if(col("a.score") == col("b.score")).alias("same_score"),
            avg(F.abs(col("a.score") - col("b.score"))).alias("mean_gap"),
        )
    )
    return (
        agreement.join(raters.toDF("first", "reviewer_a"), "first")
        .join(raters.toDF("second", "reviewer_b"), "second")
        .select("reviewer_a", "reviewer_b", "common_runs", "same_score", "mean_gap")
    )
