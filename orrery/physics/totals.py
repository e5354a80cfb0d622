"""System-wide aggregates per snapshot and their trends over a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    lit,
    max_by,
    median,
    min_by,
    nullif,
    when,
)

from orrery.functions.mechanics import angular_momentum, kinetic_energy
from orrery.model import BODIES, ITERATION, RUN, RUNS, SNAPSHOT, SNAPSHOTS
from orrery.operators.lookup import Lookup
from orrery.operators.states import transform_per_snapshot
from orrery.sources.folders import checkpointed
from orrery.sources.tables import Source, read_table, read_tables

DRIFT_TOLERANCE = 0.01


def _aggregate_snapshot_totals(states: DataFrame) -> DataFrame:
    mass = col("massa_corpo")
    return states.groupBy(SNAPSHOT).agg(
        count("*").alias("bodies"),
        F.sum(mass).alias("total_mass"),
        F.sum(kinetic_energy()).alias("kinetic_energy"),
        F.sum(angular_momentum()).alias("angular_momentum"),
        (F.sum(mass * col("pos_x")) / F.sum(mass)).alias("centre_x"),
        (F.sum(mass * col("pos_y")) / F.sum(mass)).alias("centre_y"),
    )


def snapshot_totals(
    spark: SparkSession, source: Source, run: int | None = None
) -> DataFrame:
    """Return each snapshot's total mass, kinetic energy, angular momentum and centre of mass."""
    return transform_per_snapshot(
        read_table(spark, source, BODIES, run), _aggregate_snapshot_totals
    )


def conservation_drift(
    spark: SparkSession,
    source: Source,
    run: int | None = None,
    tolerance: float = DRIFT_TOLERANCE,
) -> DataFrame:
    """Measure the drift in mass and angular momentum between each run's first and last snapshot.

    ``first_breach`` is the first iteration at which either drifts by more than ``tolerance``
    relative to its initial value. An initial angular momentum of 0 gives a null ratio and never
    triggers a breach.
    """
    totals = checkpointed(
        snapshot_totals(spark, source, run).selectExpr(
            *SNAPSHOT, "total_mass AS mass", "angular_momentum AS momentum"
        )
    )
    initial_totals = totals.groupBy(RUN).agg(
        min_by("mass", ITERATION).alias("first_mass"),
        nullif(min_by("momentum", ITERATION), lit(0.0)).alias("first_momentum"),
    )
    mass_breached, momentum_breached = (
        F.abs(col(name) - col(f"first_{name}")) > tolerance * F.abs(f"first_{name}")
        for name in ("mass", "momentum")
    )
    # Copy the join key: Spark will not split a skewed join partition if the next step groups by
    # the key itself.
    return (
        Lookup(initial_totals.withColumn("run", col(RUN)), [RUN])
        .inner_join(totals)
        .groupBy(col("run").alias(RUN))
        .agg(
            F.min(ITERATION).alias("first_iteration"),
            F.max(ITERATION).alias("last_iteration"),
            max_by(expr("mass / first_mass"), ITERATION).alias("mass_ratio"),
            max_by(expr("momentum / first_momentum"), ITERATION).alias(
                "momentum_ratio"
            ),
            F.min(when(mass_breached | momentum_breached, col(ITERATION))).alias(
                "first_breach"
            ),
        )
        .filter("first_iteration < last_iteration")
    )


def survival_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Return the fraction of bodies remaining in each tenth of a run, by initial size band.

    The exact median is cheap here: Spark keeps one counter per distinct value, and cardinality is
    low because each value is a body count divided by one of a band's 100 initial sizes.
    """
    runs, snapshots, bodies = read_tables(spark, source, RUNS, SNAPSHOTS, BODIES)
    valid_runs = runs.filter("qtd_corpos_inicial > 0 AND num_interacoes > 0")
    valid_snapshots = snapshots.join(valid_runs, RUN).filter(
        col(ITERATION).between(0, col("num_interacoes"))
    )
    survival_rate = max_by(col("count") / col("qtd_corpos_inicial"), ITERATION)
    return (
        valid_snapshots.join(bodies.groupBy(SNAPSHOT).count(), SNAPSHOT)
        .groupBy(
            RUN,
            expr("int(qtd_corpos_inicial div 100 * 100) AS size_band"),
            expr("int(10 * num_iteracao div num_interacoes) AS progress_tenth"),
        )
        .agg(survival_rate.alias("share"))
        .groupBy("size_band", "progress_tenth")
        .agg(
            count("*").alias("runs"),
            avg("share").alias("mean_share"),
            median("share").alias("median_share"),
        )
    )
