"""Match 64-bit fingerprints within a Hamming distance threshold using a binary trie self-join.

Trie nodes are traversed in pairs. Each pair tracks the Hamming distance between its two paths, and
is pruned once that distance exceeds the error budget.

Near the root every path exists, so a constant budget of ``k`` would prune almost nothing there.
Instead, the bits are split into ``k + 1`` blocks: if two fingerprints differ in at most ``k`` bits,
some rotation of the blocks has fewer than ``j`` differences in its first ``j`` blocks, for every
``j`` (Qin and Xiao, "Pigeonring", 2018). The trie is therefore traversed once per rotation, with a
budget that starts at zero and increases by one per block, without missing any match.

Spark expands the top levels of the trie until every node pair is small enough for a single task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
)

from orrery.operators.kernels import find_component_roots, rebatch_by_group
from orrery.operators.lookup import Lookup

BITS = 64
KEYS_PER_PAIR = 250_000
BITS_PER_SPLIT = 4
PAIRS_PER_STEP = 1 << 16

# Key columns of a node pair: the rotation, the depth, the lower path and the XOR of the two paths.
_PAIR = ["rotation", "depth", "path", "flips"]


def error_budgets(max_distance: int) -> list[int]:
    """Return the maximum distance allowed up to and including each bit of a rotated fingerprint."""
    return [min(max_distance, bit // _block_bits(max_distance)) for bit in range(BITS)]


def _block_bits(max_distance: int) -> int:
    return BITS // (max_distance + 1)


def _rotate_fingerprint(
    fingerprint: Column, rotation: int, max_distance: int
) -> Column:
    """Rotate left by ``rotation`` blocks. Trailing bits outside the blocks stay in place."""
    shift = rotation * _block_bits(max_distance)
    ring_bits = (max_distance + 1) * _block_bits(max_distance)
    ring = fingerprint.bitwiseAND(_high_bits_mask(ring_bits))
    rotated_ring = shiftleft(ring, shift).bitwiseOR(
        shiftrightunsigned(ring, ring_bits - shift)
    )
    rotated = rotated_ring.bitwiseAND(_high_bits_mask(ring_bits)).bitwiseOR(
        fingerprint.bitwiseXOR(ring)
    )
    return rotated if rotation else fingerprint


def _high_bits_mask(num_bits: int) -> Column:
    return lit(-1 << (BITS - num_bits)).cast("bigint")


def walk_pairs(
    keys: np.ndarray,
    paths: np.ndarray,
    xor_masks: np.ndarray,
    depth: int,
    budgets: Sequence[int],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse the trie from the given node pairs, yielding the indices of matching keys in chunks.

    ``keys`` must be sorted and distinct, so each node is a contiguous range. All pairs in a chunk
    advance one level together. Chunks are processed depth-first, which bounds memory regardless of
    key density.
    """
    suffix_mask = np.uint64((1 << (BITS - depth)) - 1)
    ranges = [
        np.searchsorted(keys, bound, side)
        for path in (paths, paths ^ xor_masks)
        for bound, side in ((path, "left"), (path | suffix_mask, "right"))
    ]
    stack = [(depth, np.stack([*ranges, np.bitwise_count(xor_masks)]))]
    while stack:
        depth, pairs = stack.pop()
        a_low, a_high, b_low, b_high, errors = pairs
        num_key_pairs = (a_high - a_low) * (b_high - b_low)
        is_candidate = (num_key_pairs > 0) & (errors <= budgets[depth - 1])
        # Two single-key nodes cannot branch further, so compare their remaining bits directly.
        is_leaf_pair = is_candidate & (num_key_pairs == 1) & (a_low != b_low)
        a, b = a_low[is_leaf_pair], b_low[is_leaf_pair]
        is_match = np.bitwise_count(keys[a] ^ keys[b]) <= budgets[-1]
        if is_match.any():
            yield a[is_match], b[is_match]
        internal_pairs = pairs[:, is_candidate & (num_key_pairs > 1)]
        for start in range(0, internal_pairs.shape[1], PAIRS_PER_STEP):
            chunk = internal_pairs[:, start : start + PAIRS_PER_STEP]
            stack.append((depth + 1, _child_pairs(keys, chunk, depth)))


def _child_pairs(keys: np.ndarray, pairs: np.ndarray, depth: int) -> np.ndarray:
    a_low, a_high, b_low, b_high, errors = pairs
    shift = np.uint64(BITS - 1 - depth)
    a_mid, b_mid = (
        np.searchsorted(keys, (keys[low] >> shift | np.uint64(1)) << shift)
        for low in (a_low, b_low)
    )
    children = [
        np.stack([a_low, a_mid, b_low, b_mid, errors]),
        np.stack([a_mid, a_high, b_mid, b_high, errors]),
        np.stack([a_low, a_mid, b_mid, b_high, errors + 1]),
        np.stack([a_mid, a_high, b_low, b_mid, errors + 1])[:, a_low != b_low],
    ]
    return np.concatenate(children, axis=1)


def find_spanning_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges ``a``-``b`` spanning the connected components of distinct, matching fingerprints.

    Each task reduces its matches to at most one edge per fingerprint, so it never emits every pair
    in a dense cluster.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"the distance must be from 0 to {BITS - 1}")
    budgets = error_budgets(max_distance)

    def find_partition_edges(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, pair_ids in rebatch_by_group(batches, _PAIR):
            rotations, depths, paths, xor_masks, rotated, originals = (
                batch[name].to_numpy() for name in (*_PAIR, "key", "fingerprint")
            )
            levels = rotations * (BITS + 1) + depths
            for level in np.unique(levels):
                rows = np.flatnonzero(levels == level)
                keys, key_rows = np.unique(
                    rotated[rows].view(np.uint64), return_index=True
                )
                first_rows = rows[np.unique(pair_ids[rows], return_index=True)[1]]
                start_pairs = paths[first_rows].view(np.uint64), xor_masks[
                    first_rows
                ].view(np.uint64)
                edges = walk_pairs(keys, *start_pairs, int(depths[rows[0]]), budgets)
                nodes = originals[rows[key_rows]]
                roots = nodes[find_component_roots(len(keys), edges)]
                yield pa.record_batch(
                    {"a": nodes[nodes != roots], "b": roots[nodes != roots]}
                )

    pairs = _partition_by_node_pair(fingerprints, max_distance)
    partitioned = pairs.repartition(*_PAIR).sortWithinPartitions(_PAIR)
    return partitioned.mapInArrow(find_partition_edges, "a bigint, b bigint")


def _partition_by_node_pair(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Emit each key once per node pair covering it, with at most ``KEYS_PER_PAIR`` keys per pair."""
    budgets = error_budgets(max_distance)
    depth = _block_bits(max_distance)
    keys = [
        _rotate_fingerprint(col("fingerprint"), rotation, max_distance)
        for rotation in range(max_distance + 1)
    ]
    members = fingerprints.select(
        "fingerprint",
        posexplode(array(*keys)).alias("rotation", "key"),
        lit(0).cast("bigint").alias("flips"),
    )
    levels = []
    while True:
        prefix = col("key").bitwiseAND(_high_bits_mask(depth))
        path = least(prefix, prefix.bitwiseXOR(col("flips")))
        members = members.withColumns({"depth": lit(depth), "path": path})
        has_both_nodes = (col("flips") == 0) | (F.min(prefix) != F.max(prefix))
        sizes = members.groupBy(_PAIR).agg(
            count("*").alias("size"), has_both_nodes.alias("live")
        )
        oversized_pairs = Lookup(
            sizes.filter(col("size") > KEYS_PER_PAIR).drop("size"), _PAIR
        )
        levels.append(oversized_pairs.others(members))
        if not oversized_pairs.size:
            return reduce(DataFrame.unionByName, levels)
        step = min(BITS_PER_SPLIT, BITS - depth)
        depth += step
        digit = explode(sequence(lit(0).cast("bigint"), lit((1 << step) - 1)))
        members = (
            oversized_pairs.inner_join(members)
            .filter("live")
            .withColumn("digit", digit)
            .withColumn(
                "flips", col("flips").bitwiseOR(shiftleft("digit", BITS - depth))
            )
            .filter(bit_count("flips") <= budgets[depth - 1])
            .drop("live", "digit")
        )
