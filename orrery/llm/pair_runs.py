"""Sorted, compressed runs of the id pairs in documents, as spilled by an external sort.

A record holds the link count for one pair in one document. A run contains the records of one spill
that share a radix (the low bits of the first id), sorted by first id, second id and document. It
has two parts:

``tally``
    Each distinct pair with its document frequency, in pages that are decompressed one at a time.
``postings``
    For each record, the document's index within the spill and its link count.

Counting only reads the tallies, where even a pair that occurs in every document is a single entry.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import zstandard

ID_BITS = 20
PLACE_BITS = 16
MOST_RADIX_BITS = 64 - 2 * ID_BITS - PLACE_BITS
PAIRS_PER_PAGE = 4096

_RADIX_SHIFT = 64 - MOST_RADIX_BITS

Frames = Sequence[bytes]


def _compress_array(values: np.ndarray) -> bytes:
    """Byte-shuffle an array and compress it into a single zstandard frame."""
    return zstandard.compress(
        values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1
    )


def _decompress_array(frame: bytes, kind: str) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(frame), np.uint8)
    return byte_planes.reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _encode_page(pairs: np.ndarray, counts: np.ndarray) -> bytes:
    return _compress_array(
        np.concatenate([pairs[:1], np.diff(pairs), counts]).astype("<i8")
    )


def _decode_page(page: bytes) -> tuple[np.ndarray, np.ndarray]:
    deltas, counts = _decompress_array(page, "<i8").reshape(2, -1)
    return np.cumsum(deltas), counts


def read_pair_counts(tally: Frames) -> tuple[np.ndarray, ...]:
    """Decode a tally into its sorted pairs and their document frequencies."""
    return tuple(map(np.concatenate, zip(*map(_decode_page, tally))))


def _find_equal_value_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    return starts, np.diff(starts, append=len(values))


def link_keys(
    a: np.ndarray, b: np.ndarray, places: np.ndarray, radix_bits: int
) -> np.ndarray:
    """Pack each link into a 64-bit key that sorts by radix, first id, second id and document."""
    a, b, places = (part.astype(np.uint64) for part in (a, b, places))
    return (
        (a & (1 << radix_bits) - 1) << _RADIX_SHIFT
        | (a << ID_BITS | b) << PLACE_BITS
        | places
    )


def spill_runs(keys: np.ndarray) -> Iterator[tuple[int, Frames, Frames]]:
    """Sort keys from :func:`link_keys` in place and yield each run's radix, tally and postings."""
    keys.sort()
    radix_starts = np.searchsorted(
        keys, np.arange(1 << MOST_RADIX_BITS, dtype=np.uint64) << _RADIX_SHIFT
    )
    for radix, (low, high) in enumerate(pairwise([*radix_starts, len(keys)])):
        if low < high:
            starts, link_counts = _find_equal_value_runs(keys[low:high])
            records = (keys[low:high][starts] & (1 << _RADIX_SHIFT) - 1).view(np.int64)
            starts, doc_counts = _find_equal_value_runs(records >> PLACE_BITS)
            page_bounds = range(PAIRS_PER_PAGE, len(starts), PAIRS_PER_PAGE)
            entries = (
                np.split(part, page_bounds)
                for part in (records[starts] >> PLACE_BITS, doc_counts)
            )
            deltas = np.diff(records, prepend=0).astype("<u2")
            yield radix, [*map(_encode_page, *entries)], [
                _compress_array(deltas),
                _compress_array(link_counts.astype("<u4")),
            ]


def merge_pair_counts(tallies: Iterable[Frames]) -> Iterator[bytes]:
    """Yield pages of summed pair counts from a k-way merge that keeps one page open per tally."""

    def iter_entries(tally: Frames) -> Iterator[tuple[int, int]]:
        pages = map(_decode_page, tally)
        return chain.from_iterable(
            zip(pairs.tolist(), counts.tolist()) for pairs, counts in pages
        )

    get_pair, get_count = itemgetter(0), itemgetter(1)
    merged = groupby(heapq.merge(*map(iter_entries, tallies)), get_pair)
    totals = ((pair, sum(map(get_count, group))) for pair, group in merged)
    while page := list(islice(totals, PAIRS_PER_PAGE)):
        yield _encode_page(*np.array(page).T)


class PairTotals:
    """Corpus-wide pair counts for one radix, bounded in size by the two vocabularies."""

    def __init__(self, tally: Frames):
        self.pairs, self.counts = read_pair_counts(tally)
        # Pairs with the same first id share a radix and are contiguous.
        starts, lengths = _find_equal_value_runs(self.pairs >> ID_BITS)
        self.is_best = self.counts == np.repeat(
            np.maximum.reduceat(self.counts, starts), lengths
        )

    def contributions(self, tally: Frames, postings: Frames) -> tuple[np.ndarray, ...]:
        """Return a run's document indices with their best-link counts and summed pair counts."""
        pairs, doc_counts = read_pair_counts(tally)
        pair_indices = np.searchsorted(self.pairs, pairs)
        doc_indices = np.cumsum(
            _decompress_array(postings[0], "<u2"), dtype=np.uint16
        ).astype(np.intp)
        link_counts = _decompress_array(postings[1], "<u4").astype(np.int64)
        best_links, count_sums = np.zeros((2, doc_indices.max() + 1), np.int64)
        np.add.at(
            best_links,
            doc_indices,
            link_counts * np.repeat(self.is_best[pair_indices], doc_counts),
        )
        np.add.at(
            count_sums,
            doc_indices,
            link_counts * np.repeat(self.counts[pair_indices], doc_counts),
        )
        present_docs = np.flatnonzero(count_sums)
        return present_docs, best_links[present_docs], count_sums[present_docs]
