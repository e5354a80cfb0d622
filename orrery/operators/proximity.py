"""Exact neighbour searches over 2D points.

Points have group keys, a unique ``id``, and ``x`` and ``y``, and are only compared within a group.
The ``swept`` functions need no shuffle, but each group must be of bounded size and contained in
one partition. The other functions use a spatial grid to handle groups of any size.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    min_by,
    rint,
    struct,
    try_divide,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from orrery.functions.mechanics import magnitude
from orrery.operators.changes import union_all
from orrery.operators.graphs import connected_components
from orrery.operators.groups import build_block_pairs, member_pairs
from orrery.operators.kernels import (
    find_component_roots,
    find_pairs_within_radius,
    rebatch_by_group,
)
from orrery.operators.lookup import Lookup
from orrery.sources.folders import checkpointed, written

POINTS_PER_BLOCK = 1024
TARGETS_PER_CELL = 256
CELL_DIVISIONS = 4

# Pad the radius when selecting cells, so that floating-point error cannot drop a pair.
_SLACK = 1.001


def _cell_index(coordinate: Column, cell_size: float) -> Column:
    """Return the grid cell index as a double, so that extreme coordinates cannot overflow it."""
    return rint(coordinate / cell_size) + 0.0


def _explode_cell_range(low: Column, high: Column, cell_size: float) -> Column:
    """Explode an interval shorter than ``cell_size`` into the one or two cells it overlaps."""
    return explode(
        array_distinct(array(_cell_index(low, cell_size), _cell_index(high, cell_size)))
    )


def _bounding_box() -> list[Column]:
    return [
        expr(f"{agg}({axis}) AS {agg}_{axis}")
        for axis in "xy"
        for agg in ("min", "max")
    ]


def _distance_to_box(x: Column, y: Column) -> Column:
    axis_distances = [
        greatest(col(f"min_{axis}") - coord, coord - col(f"max_{axis}"), lit(0.0))
        for axis, coord in zip("xy", (x, y))
    ]
    return magnitude(*axis_distances)


def swept_pairs(points: DataFrame, keys: Sequence[str], radius: float) -> DataFrame:
    """Return each pair of points within ``radius`` once, as structs ``a`` and ``b``."""
    point_schema = points.drop(*keys).schema
    schema = StructType(
        [*points.select(*keys).schema, *(StructField(n, point_schema) for n in "ab")]
    )

    def generate_pairs(batches):
        for batch, groups in rebatch_by_group(batches, keys):
            structs = batch.drop_columns(keys).to_struct_array()
            for a_indices, b_indices in find_pairs_within_radius(batch, groups, radius):
                pairs = (
                    batch.select(keys)
                    .take(a_indices)
                    .append_column("a", structs.take(a_indices))
                )
                yield pairs.append_column("b", structs.take(b_indices))

    return points.sortWithinPartitions(*keys).mapInArrow(generate_pairs, schema)


def tiled_pairs(points: DataFrame, keys: Sequence[str], radius: float) -> DataFrame:
    """Return the same pairs as :func:`swept_pairs`, for groups of any size.

    Each point is replicated to the tiles within the radius above it and to its right. To avoid
    duplicates, a pair is emitted only by the tile at the upper right corner of its bounding box,
    which receives both points.
    """
    tile_size = 2 * radius
    padded_radius = radius * _SLACK
    tiles = checkpointed(points)
    for axis in "xy":
        coord = col(axis)
        tiles = tiles.withColumn(
            f"tile_{axis}", _explode_cell_range(coord, coord + padded_radius, tile_size)
        )
    block_pairs = build_block_pairs(
        tiles, [*keys, "tile_x", "tile_y"], "id", POINTS_PER_BLOCK
    )
    a, b = col("a"), col("b")
    pairs = member_pairs(block_pairs, "id").filter(
        magnitude(a.x - b.x, a.y - b.y) <= radius
    )
    for axis in "xy":
        pairs = pairs.filter(
            col(f"tile_{axis}") == _cell_index(greatest(a[axis], b[axis]), tile_size)
        )
    return pairs.select(*keys, "a", "b")


def find_nearest_within_radius(
    probes: DataFrame, targets: DataFrame, keys: Sequence[str], radius: float
) -> DataFrame:
    """Return the keys, ``id`` and ``nearest`` target of each probe with a target within ``radius``.

    Ties go to the lower id. Each probe is compared with the targets in cells within the radius.
    Dense cells are first subdivided recursively, and subcells that cannot contain the nearest
    target are pruned, which avoids a brute-force search of a dense cell.
    """
    padded_radius = radius * _SLACK
    cell_size = 2 * padded_radius * _SLACK
    x, y, px, py = (col(name) for name in ("x", "y", "px", "py"))
    cell_keys = [*keys, "cell"]
    targets = written(
        targets.select(
            *keys,
            xxhash64(_cell_index(x, cell_size), _cell_index(y, cell_size)).alias(
                "cell"
            ),
            col("id").alias("target"),
            x,
            y,
        )
    )
    probe_cells = (
        probes.withColumn(
            "cell_x",
            _explode_cell_range(x - padded_radius, x + padded_radius, cell_size),
        )
        .withColumn(
            "cell_y",
            _explode_cell_range(y - padded_radius, y + padded_radius, cell_size),
        )
        .selectExpr(
            *keys, "xxhash64(cell_x, cell_y) AS cell", "id", "x AS px", "y AS py"
        )
    )
    candidate_dfs = []
    while True:
        cells = targets.groupBy(cell_keys).agg(
            count("*").alias("targets"), *_bounding_box()
        )
        dense_cells = Lookup(cells.filter(col("targets") > TARGETS_PER_CELL), cell_keys)
        # The sort-merge hint spreads the comparisons over all tasks even when there are few targets.
        candidate_dfs.append(
            probe_cells.join(dense_cells.others(targets).hint("merge"), cell_keys)
        )
        if not dense_cells.size:
            break
        probe_cells, targets = _split_dense_cells(
            probe_cells, targets, dense_cells, keys, radius
        )
    candidates = union_all(candidate_dfs).withColumn(
        "distance", magnitude(x - px, y - py)
    )
    return (
        candidates.filter(col("distance") <= radius)
        .groupBy(*keys, "id")
        .agg(F.min(struct("distance", "target"))["target"].alias("nearest"))
    )


def _split_dense_cells(
    probe_cells: DataFrame,
    targets: DataFrame,
    dense_cells: Lookup,
    keys: Sequence[str],
    radius: float,
) -> tuple[DataFrame, DataFrame]:
    """Subdivide dense cells, reassigning their targets and the relevant probes to the subcells."""
    x, y, px, py = (col(name) for name in ("x", "y", "px", "py"))

    def subcell_index(axis: str) -> Column:
        low = col(f"min_{axis}")
        high = col(f"max_{axis}")
        fraction = coalesce(try_divide(col(axis) - low, high - low), lit(0.0))
        return least(floor(fraction * CELL_DIVISIONS), lit(CELL_DIVISIONS - 1))

    # Deduplicate targets by position so every dense cell can be split. Ties go to the lowest id anyway.
    subcell_targets = written(
        dense_cells.inner_join(targets)
        .withColumn("part", xxhash64("cell", subcell_index("x"), subcell_index("y")))
        .groupBy(*keys, "cell", "part", x, y)
        .agg(F.min("target").alias("target"))
    )
    subcells = written(
        subcell_targets.groupBy(*keys, "cell", "part").agg(
            *_bounding_box(), *(min_by(axis, "target").alias(axis) for axis in "xy")
        )
    )
    distance_upper_bound = F.min(magnitude(x - px, y - py)).over(
        Window.partitionBy(*keys, "id")
    )
    candidates = (
        dense_cells.matching(probe_cells)
        .join(subcells, [*keys, "cell"])
        .withColumn("at_least", _distance_to_box(px, py))
        .filter(col("at_least") <= radius)
        .withColumn("best_so_far", distance_upper_bound)
        .filter("at_least <= best_so_far")
    )
    return (
        written(candidates.withColumn("cell", col("part")).select(probe_cells.columns)),
        subcell_targets.withColumn("cell", col("part")).select(targets.columns),
    )


def swept_groups(points: DataFrame, keys: Sequence[str], radius: float) -> DataFrame:
    """Find connected components, where points within ``radius`` of each other share an edge.

    Returns the keys and ``id`` of each point with its ``group_id`` (the lowest id in its
    component) and ``group_size``.
    """
    schema = (
        points.select(*keys, "id").schema.toDDL()
        + ", group_id bigint, group_size bigint"
    )

    def label_components(batches):
        for batch, groups in rebatch_by_group(batches, keys):
            roots = find_component_roots(
                len(batch), find_pairs_within_radius(batch, groups, radius)
            )
            ids = batch["id"].to_numpy()
            min_ids = ids.copy()
            np.minimum.at(min_ids, roots, ids)
            labelled = batch.select([*keys, "id"]).append_column(
                "group_id", min_ids[roots]
            )
            yield labelled.append_column("group_size", np.bincount(roots)[roots])

    return points.sortWithinPartitions(*keys).mapInArrow(label_components, schema)


def gridded_groups(points: DataFrame, keys: Sequence[str], radius: float) -> DataFrame:
    """Find the same components as :func:`swept_groups` at any scale, without enumerating pairs.

    Cells are small enough that all points in a cell are connected, so each cell is one graph node.
    Two cells share an edge if a point in one has a neighbour within ``radius`` in the other.
    """
    cell_size = radius / 1.5
    cell_keys = [*keys, "cell_x", "cell_y"]
    binned_points = written(
        points.withColumns({f"cell_{a}": _cell_index(col(a), cell_size) for a in "xy"})
    )
    cells = written(
        binned_points.groupBy(cell_keys).agg(
            F.min("id").alias("node"), count("*").alias("points"), *_bounding_box()
        )
    )
    members = written(binned_points.join(cells.select(*cell_keys, "node"), cell_keys))

    # Neighbours are at most two cells away. Edges are undirected, so half of the offsets suffice.
    offsets = [(dx, dy) for dx in range(3) for dy in range(-2, 3) if (dx, dy) > (0, 0)]
    offset_structs = [
        struct(lit(dx).alias("dx"), lit(dy).alias("dy")) for dx, dy in offsets
    ]
    adjacent_cells = written(
        cells.select(*cell_keys, "node", inline(array(offset_structs)))
        .selectExpr(*keys, "cell_x + dx AS cell_x", "cell_y + dy AS cell_y", "node")
        .join(cells.withColumnRenamed("node", "other"), cell_keys)
        .drop(*cell_keys)
    )
    box_within_radius = _distance_to_box(col("x"), col("y")) <= radius
    probes = members.join(adjacent_cells, "node").filter(box_within_radius)
    matches = find_nearest_within_radius(
        probes, members.withColumnRenamed("node", "other"), ["other"], radius
    )
    edges = matches.join(members, "id").selectExpr("node AS a", "other AS b")

    labelled = written(
        cells.join(connected_components(edges), "node", "left").select(
            "node", "points", coalesce("component", "node").alias("component")
        )
    )
    groups = labelled.groupBy("component").agg(
        F.min("node").alias("group_id"), F.sum("points").alias("group_size")
    )
    node_groups = Lookup(groups, ["component"]).inner_join(labelled)
    return members.join(node_groups, "node").select(
        *keys, "id", "group_id", "group_size"
    )
