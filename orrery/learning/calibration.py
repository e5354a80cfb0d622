"""Calibrate ratings by separating run quality from rater bias."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from orrery.model import RATINGS, RUN
from orrery.operators.groups import oversized_groups
from orrery.reports.raters import with_raters
from orrery.sources.folders import RollingCheckpoint, written
from orrery.sources.metrics import run_with_metrics
from orrery.sources.tables import Source, read_table

PENALTY = 2.0
TOLERANCE = 1e-9
# The solver fails after this many consecutive iterations without reducing the residual.
PATIENCE = 50
LINKS_PER_PART = 100_000
LINKS_PER_TASK = 2_000_000

_SUMS = (
    "max(abs(r))",
    "sum(r * r / diagonal)",
    "sum(p * q)",
    "sum(r * q / diagonal)",
    "sum(q * q / diagonal)",
)


class ConvergenceError(ArithmeticError):
    """Raised when the solver encounters a non-finite value or stops converging."""


def conjugate_gradient(
    system: DataFrame, off_diagonal: Callable[[DataFrame], DataFrame], tolerance: float
) -> DataFrame:
    """Solve a symmetric positive definite system whose vectors are DataFrames.

    ``system`` has one row per unknown, with columns ``key``, ``diagonal`` and ``target``.
    ``off_diagonal`` multiplies the rest of the matrix (the matrix minus ``diagonal``) by a vector
    with columns ``key`` and ``value``. Returns ``key`` and ``x`` once all residuals are within
    ``tolerance``, and raises :class:`ConvergenceError` rather than return an unconverged result.

    The diagonal is the preconditioner. Each iteration runs one matrix-vector product and observes
    one row of aggregate metrics, from which both step sizes are derived.
    """
    state = system.selectExpr(
        "key", "diagonal", "0D AS x", "target AS r", "target / diagonal AS p"
    )
    checkpoint = RollingCheckpoint(system.sparkSession)
    best_rr = math.inf
    stall_count = 0
    while stall_count < PATIENCE:
        product = off_diagonal(state.selectExpr("key", "p AS value"))
        state = state.join(product, "key").selectExpr(
            *state.columns, "diagonal * p + value AS q"
        )
        state, (max_residual, rr, pq, rq, qq) = run_with_metrics(
            state, _SUMS, checkpoint.write
        )
        if max_residual is None or max_residual <= tolerance:
            return state.select("key", "x")
        if not (math.isfinite(max_residual) and 0 < pq < math.inf):
            raise ConvergenceError("the system is not finite and positive definite")
        best_rr, stall_count = (rr, 0) if rr < best_rr else (best_rr, stall_count + 1)
        alpha = rr / pq
        beta = max(0.0, 1 - 2 * alpha * rq / rr + alpha * alpha * qq / rr)
        x, r, p, q, diagonal = (col(name) for name in ("x", "r", "p", "q", "diagonal"))
        state = state.withColumns(
            {
                "x": x + alpha * p,
                "r": r - alpha * q,
                "p": (r - alpha * q) / diagonal + beta * p,
            }
        ).drop("q")
    raise ConvergenceError(
        f"a residual of {max_residual} is left after {PATIENCE} passes without progress"
    )


class _PartitionedEdges:
    """Edges partitioned by key and cached once, so each iteration shuffles only the vector.

    Hot keys with more than ``LINKS_PER_PART`` edges are salted, and their vector entries are
    replicated to every salt value.
    """

    def __init__(self, edges: DataFrame, key: str):
        self._key = key
        self._hot = oversized_groups(edges, [key], LINKS_PER_PART)
        self._parts = coalesce(ceil(col("group_rows") / LINKS_PER_PART), lit(1))
        salt = pmod(xxhash64(*edges.columns), self._parts)
        salted = self._hot.left_join(edges).select(*edges.columns, salt.alias("part"))
        salted = salted.repartition(edges.count() // LINKS_PER_TASK + 1, key, "part")
        self.links = salted.sortWithinPartitions(key, "part").persist()

    def join(self, vector: DataFrame) -> DataFrame:
        salt = explode(sequence(lit(0), self._parts - 1))
        replicated = self._hot.left_join(vector).select(
            *vector.columns, salt.alias("part")
        )
        return self.links.join(replicated, [self._key, "part"])


def calibrated_ratings(
    spark: SparkSession,
    source: Source,
    penalty: float = PENALTY,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Score each run as the global mean plus a run effect, adjusted for rater bias.

    Run effects and rater biases are fitted by ridge regression on the valid scores. The effects
    follow directly from the biases, so only the biases are solved for, which halves the iterations.
    Runs and raters are never collected to the driver, and every score is within ``tolerance`` of
    the exact solution.
    """
    ratings, _ = with_raters(read_table(spark, source, RATINGS))
    edges = written(
        ratings.groupBy(RUN, col("rater").alias("key")).agg(
            count("*").alias("n"), F.sum("nota_interesse").alias("total")
        )
    )
    global_mean = edges.selectExpr("sum(total) / sum(n)").first()[0] or 0.0
    n, value = col("n"), col("value")
    deviation = col("total") - global_mean * n
    by_run = _PartitionedEdges(edges, RUN)
    by_rater = _PartitionedEdges(edges, "key")

    def group_effects_by_rater(df: DataFrame, contribution: Column) -> GroupedData:
        """Compute each run's regularized ``effect``, join it to the edges and group by rater."""
        effect = F.sum(contribution) / (F.sum(n) + penalty)
        return by_run.join(df.groupBy(RUN).agg(effect.alias("effect"))).groupBy("key")

    def multiply_off_diagonal(biases: DataFrame) -> DataFrame:
        rater_groups = group_effects_by_rater(by_rater.join(biases), -n * value)
        return rater_groups.agg(F.sum(n * col("effect")).alias("value"))

    system = group_effects_by_rater(edges, deviation).agg(
        (F.sum(n) + penalty).alias("diagonal"),
        F.sum(deviation - n * col("effect")).alias("target"),
    )
    try:
        biases = conjugate_gradient(
            written(system), multiply_off_diagonal, tolerance * penalty
        )
    finally:
        by_run.links.unpersist()
        by_rater.links.unpersist()
    effect = F.sum(deviation - n * col("x")) / (F.sum(n) + penalty)
    return (
        edges.join(biases, "key")
        .groupBy(RUN)
        .agg(
            F.sum(n).alias("ratings"),
            (F.sum("total") / F.sum(n)).alias("mean_score"),
            (global_mean + effect).alias("calibrated_score"),
        )
    )
