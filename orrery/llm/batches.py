"""Helpers for splitting Arrow batches by size and accessing their text as bytes within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 4 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def balanced_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into index ranges of roughly equal total size.

    Excluding its last item, no range exceeds ``limit``.
    """
    offsets = lengths_to_offsets(sizes)
    num_ranges = max(1, -(-int(offsets[-1]) // limit))
    split_points = np.searchsorted(
        offsets[:-1], np.arange(num_ranges) * offsets[-1] / num_ranges
    )
    boundaries = np.unique(np.append(split_points, len(sizes))).tolist()
    return zip(boundaries, boundaries[1:])


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], *columns: str, limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the given columns total about ``limit`` bytes per batch."""
    for batch in batches:
        sizes = sum(pc.binary_length(batch[column]).to_numpy() for column in columns)
        for start, stop in balanced_ranges(sizes, limit):
            yield batch.slice(start, stop - start)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of ``texts``, which must have no nulls."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def texts_from_utf8_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets, as the zero-copy inverse of :func:`utf8_bytes`.

    Any offsets that fall on character boundaries are valid.
    """
    buffers = pa.py_buffer(offsets.astype(np.int64, copy=False)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)
