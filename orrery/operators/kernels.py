"""NumPy kernels that run inside Spark tasks on groups of bounded size."""

import sys
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Serialize these helpers by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIRS_PER_CHUNK = 500_000

IndexPairs = tuple[np.ndarray, np.ndarray]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign key-sorted batches to group boundaries and yield each with batch-local group IDs."""
    carryover = []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        is_group_start = np.zeros(len(batch), dtype=bool)
        for key in keys:
            values = batch[key].to_numpy()
            is_group_start[1:] |= values[1:] != values[:-1]
        group_ids = np.cumsum(is_group_start)
        last_start = np.flatnonzero(is_group_start).max(initial=0)
        if last_start:
            yield batch.slice(0, last_start), group_ids[:last_start]
        carryover = [batch.slice(last_start)]
    for batch in carryover:
        yield batch, np.zeros(len(batch), dtype=np.int64)


def find_pairs_within_radius(
    batch: pa.RecordBatch, group_ids: np.ndarray, radius: float
) -> Iterator[IndexPairs]:
    """Yield chunks of index pairs for same-group points (``x``, ``y``) at most ``radius`` apart.

    Uses a sweep line along x: each point is compared with successive neighbours until its group
    ends or the distance along x exceeds ``radius``.
    """
    x = batch["x"].to_numpy()
    y = batch["y"].to_numpy()
    order = np.lexsort((x, group_ids))
    x, y = np.append(x[order], np.inf), y[order]
    group_ids = np.append(group_ids, -1)
    active, offset, buffer, num_buffered = np.arange(len(order)), 0, [], 0
    while len(active):
        offset += 1
        candidates = active + offset
        with np.errstate(over="ignore"):
            dx = x[candidates] - x[active]
            in_range = (group_ids[candidates] == group_ids[active]) & (dx <= radius)
            active, dx = active[in_range], dx[in_range]
            dy = y[active + offset] - y[active]
            matches = active[np.sqrt(dx * dx + dy * dy) <= radius]
        buffer.append((order[matches], order[matches + offset]))
        num_buffered += len(matches)
        if num_buffered >= PAIRS_PER_CHUNK or not len(active):
            yield tuple(np.concatenate(side) for side in zip(*buffer))
            buffer, num_buffered = [], 0


def find_component_roots(num_nodes: int, edges: Iterable[IndexPairs]) -> np.ndarray:
    """Return the lowest node index in each node's connected component, using union-find."""
    roots = np.arange(num_nodes)
    for src, dst in edges:
        while (roots_differ := roots[src] != roots[dst]).any():
            src = roots[src[roots_differ]]
            dst = roots[dst[roots_differ]]
            np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(compressed := roots[roots], roots):
                roots = compressed
    return roots


def sum_mass_over_distance(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each body in two blocks, sum mass / distance over the bodies in the other block.

    Each block is a matrix with rows x, y and mass. Pairs at distance 0, including self-pairs,
    contribute nothing.
    """
    left_sums = np.empty(left.shape[1])
    right_sums = np.zeros(right.shape[1])
    for start in range(0, left.shape[1], 32):
        x, y, mass = left[:, start : start + 32, None]
        with np.errstate(over="ignore"):
            distance = np.sqrt(np.square(x - right[0]) + np.square(y - right[1]))
        distance[distance == 0] = np.inf
        left_sums[start : start + 32] = (right[2] / distance).sum(axis=1)
        right_sums += (mass / distance).sum(axis=0)
    return left_sums, right_sums


class Blocks(NamedTuple):
    """An unpacked block column: the flattened ``members``, plus each block's size and matrix."""

    members: pa.StructArray
    sizes: np.ndarray
    matrices: list[np.ndarray]


def unpack_blocks(column: pa.ListArray, fields: Sequence[str]) -> Blocks:
    """Convert each block to a matrix with one row per field. Null blocks are treated as empty."""
    members = column.flatten()
    sizes = column.value_lengths().fill_null(0).to_numpy()
    matrix = np.stack([members.field(name) for name in fields])
    return Blocks(members, sizes, np.split(matrix, np.cumsum(sizes)[:-1], axis=1))


def compute_block_pair_potentials(left: Blocks, right: Blocks) -> list[np.ndarray]:
    """Apply :func:`sum_mass_over_distance` per block pair. An empty right block is a self-pair."""
    potentials = [
        (
            sum_mass_over_distance(a, b)
            if b.size
            else (sum_mass_over_distance(a, a)[0], np.empty(0))
        )
        for a, b in zip(left.matrices, right.matrices)
    ]
    return [np.concatenate(side) for side in zip(*potentials)]


def find_nearest_in_block(
    points: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indexes and distances of each point's ``k`` nearest neighbours, one rank at a time.

    ``points`` has one row per dimension. Self-matches are excluded and ties go to the lower index.
    """
    distances = np.sqrt(sum(np.square(axis[:, None] - axis) for axis in points))
    np.fill_diagonal(distances, np.inf)
    rows = np.arange(len(distances))
    for _ in range(min(k, len(rows) - 1)):
        nearest = distances.argmin(axis=1)
        yield nearest, distances[rows, nearest]
        distances[rows, nearest] = np.inf


def find_forest_roots(
    nodes: np.ndarray, parents: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's root and depth in a forest using pointer jumping. Nodes must be unique."""
    order = np.argsort(nodes)
    parent_idx = order[np.searchsorted(nodes, parents, sorter=order) % len(nodes)]
    parent_found = nodes[parent_idx] == parents
    ancestors = np.where(parent_found, parent_idx, np.arange(len(nodes)))
    steps = parent_found.astype(np.int32)
    for _ in range(len(nodes).bit_length()):
        ancestors, steps = ancestors[ancestors], steps + steps[ancestors]
    return parents[ancestors], steps + 1
