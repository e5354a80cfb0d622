"""Detect close encounters and clusters of bodies within a snapshot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, greatest, least

from orrery.functions.mechanics import magnitude, sphere_radius
from orrery.model import BODIES, SNAPSHOT
from orrery.operators.proximity import (
    gridded_groups,
    swept_groups,
    swept_pairs,
    tiled_pairs,
)
from orrery.operators.states import transform_per_snapshot
from orrery.sources.tables import Source, read_table

ENCOUNTER_METRES = 1e9
LINK_METRES = 5e9


def _select_points(states: DataFrame, *extra_cols: Column) -> DataFrame:
    renamed_df = states.withColumnsRenamed(
        {"id_corpo": "id", "pos_x": "x", "pos_y": "y"}
    )
    return renamed_df.select(*SNAPSHOT, "id", "x", "y", *extra_cols)


def close_encounters(
    spark: SparkSession,
    source: Source,
    run: int | None = None,
    metres: float = ENCOUNTER_METRES,
) -> DataFrame:
    """Return every pair of bodies within ``metres`` of each other, and whether their spheres touch."""
    radius = sphere_radius().alias("radius")
    pairs = transform_per_snapshot(
        read_table(spark, source, BODIES, run),
        ordinary=lambda states: swept_pairs(
            _select_points(states, radius), SNAPSHOT, metres
        ),
        crowded=lambda states: tiled_pairs(
            _select_points(states, radius), SNAPSHOT, metres
        ),
    )
    distance = magnitude(expr("a.x - b.x"), expr("a.y - b.y"))
    return pairs.select(
        least("a.id", "b.id").alias("id_a"),
        greatest("a.id", "b.id").alias("id_b"),
        *SNAPSHOT,
        distance.alias("distance"),
        (distance <= expr("a.radius + b.radius")).alias("touching"),
    )


def body_groups(
    spark: SparkSession,
    source: Source,
    run: int | None = None,
    metres: float = LINK_METRES,
) -> DataFrame:
    """Group each snapshot's bodies into connected components, linking bodies within ``metres``."""
    groups = transform_per_snapshot(
        read_table(spark, source, BODIES, run),
        ordinary=lambda states: swept_groups(_select_points(states), SNAPSHOT, metres),
        crowded=lambda states: gridded_groups(_select_points(states), SNAPSHOT, metres),
    )
    return groups.select(
        col("id").alias("id_corpo"), *SNAPSHOT, "group_id", "group_size"
    )
