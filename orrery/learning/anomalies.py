"""Detect anomalous runs ahead of manual review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    log10,
    min_by,
    percentile,
    rint,
    struct,
    try_divide,
    when,
)

from orrery.functions.mechanics import (
    angular_momentum,
    distance_from_origin,
    kinetic_energy,
    speed,
)
from orrery.model import BODIES, ITERATION, RUN, RUNS, SNAPSHOT, SNAPSHOTS
from orrery.operators.states import transform_per_snapshot
from orrery.sources.folders import checkpointed
from orrery.sources.tables import Source, read_tables

# Standard outlier threshold for robust z-scores (Iglewicz and Hoaglin, 1993).
THRESHOLD = 3.5

# Relative changes below this are treated as integrator noise, even if other runs vary far less.
_NOISE = 1e-4
# In log10 units. Even when nearly all runs agree, an outlier must differ by a factor of several.
_LEAST_SPREAD = 0.15
# The 90th percentile of a normal distribution, in standard deviations.
_UPPER_DECILE = 1.2816


def _log_relative_range(column: str, scale: Column) -> Column:
    return log10(_NOISE + try_divide(F.max(column) - F.min(column), scale))


def _compute_snapshot_metrics(states: DataFrame) -> DataFrame:
    return states.groupBy(SNAPSHOT).agg(
        count("*").alias("bodies"),
        F.sum("massa_corpo").alias("mass"),
        F.sum(kinetic_energy()).alias("energy"),
        F.sum(angular_momentum()).alias("momentum"),
        F.sum(F.abs(angular_momentum())).alias("gross_momentum"),
        F.max(speed()).alias("speed"),
        F.max(distance_from_origin()).alias("distance"),
    )


def compute_anomaly_signals(snapshots: DataFrame, bodies: DataFrame) -> DataFrame:
    """Compute six log-scale signals per run, where higher values mean less plausible trajectories.

    Signals that measure change are null for runs with a single snapshot.
    """
    change_signals = {
        "mass_change": _log_relative_range("mass", F.min("mass")),
        "momentum_change": _log_relative_range("momentum", F.min("gross_momentum")),
        "energy_change": log10(try_divide(F.max("energy"), F.min("energy"))),
        "body_gain": log10(F.max("bodies") / min_by("bodies", ITERATION)),
    }
    return (
        transform_per_snapshot(bodies, _compute_snapshot_metrics)
        .join(snapshots, SNAPSHOT, "left_semi")
        .groupBy(RUN)
        .agg(
            *(
                when(count("*") > 1, signal).alias(name)
                for name, signal in change_signals.items()
            ),
            log10(1 + F.max("speed")).alias("top_speed"),
            log10(1 + F.max("distance")).alias("reach"),
        )
    )


def detect_anomalous_runs(
    spark: SparkSession, source: Source, threshold: float = THRESHOLD
) -> DataFrame:
    """Score each run by the highest robust z-score among its signals, and flag outliers.

    Scores use the median and the spread of the upper half across runs, because outliers would
    inflate a mean and standard deviation and mask themselves. ``signal`` names the highest-scoring
    signal. Runs without recorded bodies have a null score and are not flagged.
    """
    runs, snapshots, bodies = read_tables(spark, source, RUNS, SNAPSHOTS, BODIES)
    signals = checkpointed(
        runs.select(RUN).join(compute_anomaly_signals(snapshots, bodies), RUN, "left")
    )
    signal_cols = signals.columns[1:]
    # Round to 0.01 log10 units to bound the number of distinct values that exact percentiles track.
    percentiles = signals.agg(
        *(percentile(rint(col(c) * 100) / 100, [0.5, 0.9]) for c in signal_cols)
    )
    scores = []
    for name, baseline in zip(signal_cols, percentiles.first()):
        median, p90 = baseline or (0.0, 0.0)
        spread = max(_LEAST_SPREAD, (p90 - median) / _UPPER_DECILE)
        score = ((col(name) - median) / spread).alias("score")
        scores.append(when(score.isNotNull(), struct(score, lit(name).alias("signal"))))
    return signals.withColumn("worst", greatest(*scores)).select(
        RUN,
        (col("worst.score") > threshold).eqNullSafe(True).alias("anomalous"),
        "worst.score",
        "worst.signal",
        *signal_cols,
    )
