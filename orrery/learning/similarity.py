"""Find the runs with the most similar final states, to show how rare a configuration is."""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    conv,
    explode,
    expr,
    floor,
    least,
    lit,
    log10,
    posexplode,
    shiftleft,
    shiftright,
    sort_array,
    struct,
)

from orrery.functions.mechanics import distance_from_origin, speed
from orrery.model import FINAL_BODIES, RUN
from orrery.operators.kernels import find_nearest_in_block, rebatch_by_group
from orrery.operators.ordering import add_row_numbers
from orrery.sources.folders import checkpointed
from orrery.sources.tables import Source, read_table

NEIGHBOURS = 5
RUNS_PER_BLOCK = 256

TRAITS = ["size", "mass", "spread", "pace"]

# With d + 1 evenly shifted curves in d dimensions, any two nearby points stay close on at least
# one curve (Chan, "Approximate nearest neighbor queries revisited", 1998).
_CURVES = len(TRAITS) + 1
_WORD_BITS = 15
_LARGEST_LOG = 309.0


def compute_run_features(bodies: DataFrame) -> DataFrame:
    """Compute each run's log-scaled body count, total mass, mean distance and mean speed."""
    features = [
        F.count("*"),
        F.sum("massa_corpo"),
        1 + avg(distance_from_origin()),
        1 + avg(speed()),
    ]
    log_features = (least(log10(feature), lit(_LARGEST_LOG)) for feature in features)
    return (
        bodies.filter("massa_corpo > 0")
        .groupBy(RUN)
        .agg(*log_features)
        .toDF(RUN, *TRAITS)
    )


def _z_order(coordinates: list[Column], shift: int) -> Column:
    """Interleave 15 bits from each of four coordinates into a Z-order key.

    Parsing a binary string as hexadecimal spaces its bits four positions apart.
    """
    words = (
        shiftright(axis, shift).bitwiseAND((1 << _WORD_BITS) - 1)
        for axis in coordinates
    )
    spaced_bits = (conv(F.bin(word), 16, 10).cast("bigint") for word in words)
    return reduce(
        add, (shiftleft(bits, offset) for offset, bits in enumerate(spaced_bits))
    )


def _assign_z_order_blocks(runs: DataFrame, size: int) -> DataFrame:
    """Sort the runs along each shifted Z-order curve and split them into equal-sized blocks."""
    count, *bounds = runs.agg(
        F.count("*"), *(array(F.min(c), F.max(c)) for c in TRAITS)
    ).first()
    mins = [low or 0.0 for low, _ in bounds]
    extent = max((high or 0.0) - low for low, (_, high) in zip(mins, bounds)) or 1.0
    shifted = [
        (col(c) - low) / extent + col("curve") / _CURVES for c, low in zip(TRAITS, mins)
    ]
    coordinates = [floor(axis * (1 << (2 * _WORD_BITS - 1))) for axis in shifted]
    keyed_runs = runs.withColumn(
        "curve", explode(lit(list(range(_CURVES))))
    ).withColumns(
        {"coarse": _z_order(coordinates, _WORD_BITS), "fine": _z_order(coordinates, 0)}
    )
    ranked_runs = add_row_numbers(
        keyed_runs, ["curve", "coarse", "fine", RUN], "place", start=0
    )
    block = expr(f"place * {max(1, count // size)} div {max(1, count)}")
    return ranked_runs.select(block.alias("block"), RUN, *TRAITS)


def find_nearest_runs(runs: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Find each run's approximate nearest neighbours in feature space, with exact distances.

    Each run is compared with one block per curve. Blocks are assigned by rank, so the work per run
    is constant regardless of skew, even if a third of the runs are identical.
    """

    def search_blocks(batches):
        for batch, block_ids in rebatch_by_group(batches, ["block"]):
            run_ids = batch[RUN].to_numpy()
            points = np.stack([batch[name] for name in TRAITS])
            for rows in np.split(
                np.arange(len(batch)), np.flatnonzero(np.diff(block_ids)) + 1
            ):
                for nearest, distance in find_nearest_in_block(
                    points[:, rows], neighbours
                ):
                    columns = [run_ids[rows], run_ids[rows][nearest], distance]
                    yield pa.record_batch(columns, names=[RUN, "neighbour", "distance"])

    candidates = (
        _assign_z_order_blocks(checkpointed(runs), max(RUNS_PER_BLOCK, neighbours + 1))
        .repartition("block")
        .sortWithinPartitions("block", RUN)
        .mapInArrow(search_blocks, f"{RUN} bigint, neighbour bigint, distance double")
    )
    top_k = F.slice(
        sort_array(collect_set(struct("distance", "neighbour"))), 1, neighbours
    )
    return (
        candidates.groupBy(RUN)
        .agg(top_k.alias("best"))
        .select(RUN, posexplode("best"))
        .selectExpr(RUN, "pos + 1 AS position", "col.neighbour", "col.distance")
    )


def similar_final_states(
    spark: SparkSession, source: Source, neighbours: int = NEIGHBOURS
) -> DataFrame:
    """For each exported run, return the runs with the most similar final states."""
    return find_nearest_runs(
        compute_run_features(read_table(spark, source, FINAL_BODIES)), neighbours
    )
