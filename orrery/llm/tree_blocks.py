"""Store an aligned subtree of a Merkle tree in van Emde Boas layout.

The tree is split at half its height. The top half is stored first, followed by each bottom
subtree, and all are laid out recursively (Prokop, "Cache-Oblivious Algorithms", 1999). A
leaf-to-root path therefore touches few pages and cache lines, regardless of their size.
No pointers are stored: :func:`address` computes each node's position.
"""

from __future__ import annotations

from binascii import hexlify
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orrery.llm.batches import texts_from_utf8_bytes

_DIGEST = np.dtype("V32")
_HEX_DIGITS = 2 * _DIGEST.itemsize


def address(height: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Return the array positions of nodes ``index`` at ``depth``; leaves are at depth ``height``."""
    if height == 0:
        return np.zeros_like(index)
    top_levels = (height + 1) // 2
    if depth < top_levels:
        return address(top_levels - 1, depth, index)
    height = height - top_levels
    depth = depth - top_levels
    subtree, local_index = np.divmod(index, 1 << depth)
    return (
        (1 << top_levels)
        - 1
        + subtree * ((2 << height) - 1)
        + address(height, depth, local_index)
    )


def build_block(leaves: bytes, height: int) -> bytes:
    """Build a Merkle tree block from at most ``2 ** height`` leaf digests.

    The root is stored first, and missing nodes are zero-filled. Each parent is the hash of its
    children's hex-encoded digests, even if it has only one child.
    """
    nodes = np.zeros((2 << height) - 1, _DIGEST)
    leaf_digests = np.frombuffer(leaves, _DIGEST)
    positions = address(height, height, np.arange(len(leaf_digests)))
    nodes[positions] = leaf_digests
    for depth in reversed(range(height)):
        level_hex, pair_size = hexlify(nodes[positions].tobytes()), 2 * _HEX_DIGITS
        parents = [
            sha256(level_hex[i : i + pair_size]).digest()
            for i in range(0, len(level_hex), pair_size)
        ]
        positions = address(height, depth, np.arange(len(parents)))
        nodes[positions] = np.frombuffer(b"".join(parents), _DIGEST)
    return nodes.tobytes()


def sibling_paths(
    block: bytes, height: int, n_leaves: int, leaf_indices: np.ndarray
) -> pa.ListArray:
    """Return the Merkle proof for each of ``leaf_indices`` in a block with ``n_leaves`` leaves.

    Paths run from leaf to root. Each step holds the left sibling's digest in ``before`` or the
    right sibling's in ``after``. A side with no sibling is an empty string.
    """
    siblings = leaf_indices[:, None] >> np.arange(height) ^ 1
    positions = np.empty_like(siblings)
    for level in range(height):
        positions[:, level] = address(height, height - level, siblings[:, level])
    hex_bytes = np.frombuffer(
        hexlify(np.frombuffer(block, _DIGEST)[positions].tobytes()), np.uint8
    )
    digests = texts_from_utf8_bytes(
        hex_bytes, _HEX_DIGITS * np.arange(positions.size + 1)
    ).cast(pa.string())
    is_before = siblings % 2 == 0
    is_after = ~is_before & (siblings << np.arange(height) < n_leaves)
    fields = [pc.if_else(mask.ravel(), digests, "") for mask in (is_before, is_after)]
    steps = pa.StructArray.from_arrays(fields, ["before", "after"])
    return pa.ListArray.from_arrays(height * np.arange(len(leaf_indices) + 1), steps)
