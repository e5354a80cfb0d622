"""Classify the orbital stability of each run from its recorded trajectories."""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    rint,
    sequence,
    struct,
    try_divide,
    when,
)

from orrery.functions.rules import first_match
from orrery.model import BODIES, RUN, RUNS, SNAPSHOT, SNAPSHOTS
from orrery.operators.lookup import Lookup
from orrery.operators.ordering import add_row_numbers, with_preceding
from orrery.operators.states import BODY, transform_per_snapshot, recorded_bodies
from orrery.physics.orbits import heaviest, primary_columns, with_orbit, with_primary
from orrery.sources.folders import checkpointed
from orrery.sources.tables import Source, read_tables

# An orbit is erratic if it is ever unbound or its semi-major axis varies by over this fraction.
AXIS_VARIATION = 0.1
# A system is chaotic if erratic bodies account for at least this fraction of the orbiting mass.
CHAOTIC_MASS_SHARE = 0.1
# The strongest mean-motion resonances, and the relative tolerance for matching a period ratio.
RESONANCES = ((2, 1), (3, 2), (4, 3), (3, 1), (5, 3), (5, 2))
RESONANCE_WIDTH = 0.01
# A true resonance stays within this tolerance in every snapshot, not only on average.
LIBRATION_WIDTH = 0.05
# With many bodies, a few ratios always match by chance, so a resonant system needs at least this
# fraction of its orbiting mass in resonance.
RESONANT_MASS_SHARE = 0.15
# When filtering out chance matches, a mass below this fraction of another is negligible.
NEGLIGIBLE_SHARE = 0.1


def _aggregate_orbit_histories(bodies: DataFrame) -> DataFrame:
    """Return orbit statistics for each body with at least two recorded orbital states."""

    def add_primary_by_window(states: DataFrame) -> DataFrame:
        enriched = states.withColumn(
            "primary", heaviest().over(Window.partitionBy(SNAPSHOT))
        )
        return enriched.withColumns(primary_columns(col("primary"))).drop("primary")

    states = transform_per_snapshot(
        bodies, add_primary_by_window, lambda states: with_primary(states, SNAPSHOT)
    )
    axis = col("semi_major_axis")
    axis_varies = F.max(axis) - F.min(axis) > AXIS_VARIATION * avg(axis)
    return (
        with_orbit(states)
        .groupBy(BODY)
        .agg(
            count("*").alias("states"),
            F.min("id_corpo").alias("id"),
            F.max("massa_corpo").alias("mass"),
            avg("period_seconds").alias("period"),
            F.min("period_seconds").alias("shortest"),
            F.max("period_seconds").alias("longest"),
            (~bool_and("bound") | axis_varies).alias("erratic"),
        )
        .filter("states > 1")
        .drop("body")
    )


def _find_stable_bodies(orbits: DataFrame) -> DataFrame:
    """Return each stable ``body`` with the cumulative preceding mass by period and run totals."""
    stable_bodies = add_row_numbers(
        orbits.filter("NOT erratic"), [RUN, "period", "id"], "rank"
    )
    mass_aggs = F.sum("mass").alias("steady_mass"), F.max("mass").alias("heaviest")
    run_totals = Lookup(stable_bodies.groupBy(RUN).agg(*mass_aggs), [RUN])
    enriched = run_totals.inner_join(
        with_preceding(stable_bodies, [RUN], "rank", sums=["mass"])
    )
    body = struct(
        *enriched.drop(RUN).columns, expr("nvl(preceding_mass, 0) AS mass_before")
    )
    return checkpointed(enriched.select(RUN, body.alias("body")))


def _build_candidate_pairs(stable_bodies: DataFrame) -> DataFrame:
    """Return a superset of the ``inner``/``outer`` body pairs that meet the mass criteria.

    A run has at most eleven dominant bodies, which are all paired with each other. The rest are
    bucketed by cumulative mass, into cells narrow enough to hold only a few bodies of that mass
    scale. Each body is joined to those in the same or previous cell, at scales close to its own.
    """
    mass = col("body.mass")
    mass_before = col("body.mass_before")
    remaining_mass = col("body.steady_mass") - col("body.heaviest")
    # Potentially dominant bodies share a sentinel cell that cannot collide with a computed one.
    dominant = stable_bodies.filter(
        mass >= NEGLIGIBLE_SHARE * remaining_mass
    ).selectExpr("*", "0", "-0.5")

    def build_join_side(
        name: str, factor: float, position: Column, cells_back: int
    ) -> DataFrame:
        scales = sequence(
            *(floor(F.log2(mass) + sign * log2(factor)) for sign in (1, -1))
        )
        width = F.pow(2.0, col("scale") + 1) * (1 + NEGLIGIBLE_SHARE)
        cells = (
            rint(try_divide(position, width)) - offset
            for offset in range(cells_back + 1)
        )
        bucketed = stable_bodies.withColumn("scale", explode(scales))
        bucketed = bucketed.withColumn("cell", explode(array(*cells)))
        return bucketed.union(dominant).withColumnRenamed("body", name)

    inner = build_join_side("inner", 1, mass_before + mass, 0)
    outer = build_join_side("outer", NEGLIGIBLE_SHARE, mass_before, 1)
    return inner.join(outer, [RUN, "scale", "cell"])


def _find_resonant_pairs(orbits: DataFrame) -> DataFrame:
    """Return stable candidate pairs whose periods match a ``resonance``; may contain duplicates."""

    def matches_ratio(outer: str, inner: str, tolerance: float) -> Column:
        return (
            F.abs(try_divide(f"outer.{outer}", f"inner.{inner}") / col("ratio") - 1)
            <= tolerance
        )

    ratios = (
        struct(
            lit(f"{outer}:{inner}").alias("resonance"),
            lit(outer / inner).alias("ratio"),
        )
        for outer, inner in RESONANCES
    )
    pairs = _build_candidate_pairs(_find_stable_bodies(orbits)).select(
        "*", inline(array(*ratios))
    )
    return pairs.filter(
        matches_ratio("period", "period", RESONANCE_WIDTH)
        & matches_ratio("shortest", "longest", LIBRATION_WIDTH)
        & matches_ratio("longest", "shortest", LIBRATION_WIDTH)
    )


def _summarise_resonances(orbits: DataFrame) -> DataFrame:
    """Return each run's total resonant mass and the resonance of its heaviest resonant pair.

    In a dense system every body matches another by chance, so pairs are filtered on both masses.
    Either the lighter body is significant relative to the stable mass excluding the heavier, or the
    two have comparable masses with negligible mass orbiting between them, as in a resonant chain.
    """
    inner_mass = col("inner.mass")
    outer_mass = col("outer.mass")
    min_mass = least(inner_mass, outer_mass)
    max_mass = greatest(inner_mass, outer_mass)
    mass_between = col("outer.mass_before") - col("inner.mass_before") - inner_mass
    is_dominant = min_mass >= NEGLIGIBLE_SHARE * (col("inner.steady_mass") - max_mass)
    has_similar_mass = min_mass >= NEGLIGIBLE_SHARE * max_mass
    is_adjacent = mass_between < NEGLIGIBLE_SHARE * (inner_mass + outer_mass)
    pair = struct(
        (inner_mass + outer_mass).alias("mass"), "outer.id", "resonance"
    ).alias("pair")
    return (
        _find_resonant_pairs(orbits)
        .filter(is_dominant | (has_similar_mass & is_adjacent))
        .select(RUN, pair, inline(array("inner", "outer")))
        .groupBy(RUN, "id", "mass")
        .agg(F.max("pair").alias("pair"))
        .groupBy(RUN)
        .agg(
            F.max("pair")["resonance"].alias("resonance"),
            F.sum("mass").alias("resonant_mass"),
        )
    )


def classify_system_stability(
    spark: SparkSession, source: Source, run: int | None = None
) -> DataFrame:
    """Return each run's ``stability`` class and its supporting metrics.

    Orbits are computed around the heaviest body in each snapshot. A run is CHAOTIC if enough of
    the orbiting mass is unbound or on varying orbits, RESONANT if enough of it is in pairs whose
    periods keep a small integer ratio, and otherwise STABLE. It is UNDETERMINED if no orbit was
    recorded at least twice.
    """
    runs, snapshots, bodies = read_tables(
        spark, source, RUNS, SNAPSHOTS, BODIES, run=run
    )
    orbits = checkpointed(
        _aggregate_orbit_histories(recorded_bodies(bodies, snapshots))
    )
    erratic_mass = F.sum(when(col("erratic"), col("mass")).otherwise(0.0))
    run_metrics = orbits.groupBy(RUN).agg(
        count("*").alias("orbiting_bodies"),
        count_if("erratic").alias("erratic_bodies"),
        (erratic_mass / F.sum("mass")).alias("erratic_mass_share"),
        F.sum("mass").alias("mass"),
    )
    resonant_share = (col("resonant_mass") / col("mass")).alias("resonant_mass_share")
    stability = first_match(
        [
            ("UNDETERMINED", col("orbiting_bodies") == 0),
            ("CHAOTIC", col("erratic_mass_share") >= CHAOTIC_MASS_SHARE),
            ("RESONANT", resonant_share >= RESONANT_MASS_SHARE),
        ]
    ).otherwise("STABLE")
    return (
        runs.join(run_metrics, RUN, "left")
        .join(_summarise_resonances(orbits), RUN, "left")
        .fillna(0, ["orbiting_bodies", "erratic_bodies"])
        .withColumn("stability", stability)
        .select(
            RUN, "stability", *run_metrics.columns[1:-1], "resonance", resonant_share
        )
    )
