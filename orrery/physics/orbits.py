"""Energies and orbits of the bodies that were exported for review."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, sqrt, struct, try_divide, when

from orrery.functions.mechanics import GRAVITATIONAL_CONSTANT, kinetic_energy, magnitude
from orrery.model import FINAL_BODIES, RUN
from orrery.operators.groups import build_block_pairs
from orrery.operators.kernels import compute_block_pair_potentials, unpack_blocks
from orrery.operators.lookup import Lookup
from orrery.operators.states import current_states
from orrery.sources.folders import checkpointed
from orrery.sources.tables import Source, read_table

BODIES_PER_BLOCK = 2048

MOTION = ["id_corpo", "massa_corpo", "pos_x", "pos_y", "vel_x", "vel_y"]
_POINT_MASS = ["pos_x", "pos_y", "massa_corpo"]


def _read_final_states(
    spark: SparkSession, source: Source, run: int | None
) -> DataFrame:
    return current_states(read_table(spark, source, FINAL_BODIES, run), within=[RUN])


def final_total_energy(
    spark: SparkSession, source: Source, run: int | None = None
) -> DataFrame:
    """Compute each exported body's kinetic, potential and total energy within its run.

    The exact potential sums over every other body. The sum is vectorized over pairs of blocks,
    which avoids a row per pair of bodies and distributes large runs across the cluster.
    """
    bodies = checkpointed(
        _read_final_states(spark, source, run).select(
            RUN,
            "id_corpo",
            "pos_x",
            "pos_y",
            "massa_corpo",
            kinetic_energy().alias("kinetic"),
        )
    )

    def compute_partial_potentials(batches):
        for batch in batches:
            sides = [
                unpack_blocks(batch[side], _POINT_MASS) for side in ("left", "right")
            ]
            for side, potential in zip(sides, compute_block_pair_potentials(*sides)):
                mass = side.members.field("massa_corpo").to_numpy()
                yield pa.record_batch(
                    {
                        "id_corpo": side.members.field("id_corpo"),
                        RUN: np.repeat(batch[RUN].to_numpy(), side.sizes),
                        "kinetic_energy": side.members.field("kinetic"),
                        "potential": -GRAVITATIONAL_CONSTANT * mass * potential,
                    }
                )

    schema = f"id_corpo bigint, {RUN} bigint, kinetic_energy double, potential double"
    return (
        build_block_pairs(bodies, [RUN], "id_corpo", BODIES_PER_BLOCK)
        .mapInArrow(compute_partial_potentials, schema)
        .groupBy("id_corpo", RUN, "kinetic_energy")
        .agg(F.sum("potential").alias("potential_energy"))
        .withColumn("total_energy", col("kinetic_energy") + col("potential_energy"))
    )


def heaviest() -> Column:
    """Return an aggregate selecting the heaviest body's ``MOTION`` fields. Ties go to the lowest id."""
    return F.min(struct(-col("massa_corpo"), *MOTION))


def primary_columns(primary: Column) -> dict[str, Column]:
    """Flatten the struct from :func:`heaviest` into the columns that :func:`with_orbit` expects."""
    return {f"primary_{name}": primary[name] for name in MOTION}


def with_primary(states: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``primary_`` columns describing each group's heaviest body. Supports groups of any size."""
    states = checkpointed(states)
    primaries = states.groupBy(*keys).agg(heaviest().alias("primary"))
    flattened_df = primaries.withColumns(primary_columns(col("primary"))).drop(
        "primary"
    )
    return Lookup(flattened_df, keys).inner_join(states)


def with_orbit(bodies: DataFrame) -> DataFrame:
    """Add two-body orbital elements relative to the primary, dropping bodies at its position.

    The columns are ``bound`` and ``eccentricity``, and for bound bodies ``semi_major_axis`` and
    ``period_seconds``.
    """
    relative_cols = {"rx": "pos_x", "ry": "pos_y", "vx": "vel_x", "vy": "vel_y"}
    rx, ry, vx, vy, mu, mu_over_r = (
        col(name) for name in (*relative_cols, "mu", "pull")
    )
    speed_squared = vx * vx + vy * vy
    r_dot_v = rx * vx + ry * vy
    specific_energy = speed_squared / 2 - mu_over_r
    eccentricity = magnitude(
        try_divide((speed_squared - mu_over_r) * rx - r_dot_v * vx, mu),
        try_divide((speed_squared - mu_over_r) * ry - r_dot_v * vy, mu),
    )
    period = 2 * math.pi * sqrt(try_divide(F.pow("semi_major_axis", 3), mu))
    return (
        bodies.withColumns(
            {new: expr(f"{old} - primary_{old}") for new, old in relative_cols.items()}
        )
        .filter((rx != 0) | (ry != 0))
        .withColumn(
            "mu", GRAVITATIONAL_CONSTANT * expr("massa_corpo + primary_massa_corpo")
        )
        .withColumn("pull", try_divide(mu, magnitude(rx, ry)))
        .withColumns(
            {
                "bound": specific_energy < 0,
                "eccentricity": eccentricity,
                "semi_major_axis": when(
                    specific_energy < 0, -mu / (2 * specific_energy)
                ),
            }
        )
        .withColumn("period_seconds", period)
        .drop(*relative_cols, "mu", "pull")
    )


def final_orbits(
    spark: SparkSession, source: Source, run: int | None = None
) -> DataFrame:
    """Compute each exported body's bound or escape orbit around the heaviest body of its run."""
    bodies = with_primary(
        _read_final_states(spark, source, run).select(RUN, *MOTION), [RUN]
    )
    return with_orbit(bodies).select(
        "id_corpo",
        RUN,
        col("primary_id_corpo").alias("primary_id"),
        "bound",
        "eccentricity",
        "semi_major_axis",
        "period_seconds",
    )
