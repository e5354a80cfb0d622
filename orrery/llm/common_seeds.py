"""Prevent join explosion on phrases shared by many benchmark items and documents.

An overlap allows at most ``k`` mismatched words, so at least one of an item's ``k + 1`` rarest
words must match (Chaudhuri, Ganti and Kaushik, "A Primitive Operator for Similarity Joins in Data
Cleaning", 2006). These are the item's witness words. A common seed is indexed in combination with
each nearby witness word, and a document containing the seed probes the index with each of its own
nearby words. This prefix filtering introduces no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    collect_list,
    count,
    posexplode,
    sort_array,
    struct,
)

from orrery.llm.joins import skew_left_join

if TYPE_CHECKING:
    from orrery.llm.decontamination import OverlapTolerance

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SEED_BATCH_SIZE = 1 << 14


def select_witness_words(
    word_counts: np.ndarray, tolerance: OverlapTolerance
) -> np.ndarray:
    """Return a boolean mask of an item's witness words, given each word's benchmark frequency."""
    length = len(word_counts)
    max_subs = tolerance.substitutions
    is_witness = np.zeros(length + 2 * max_subs, bool)
    for part in np.array_split(np.arange(length), -(-length // tolerance.longest_part)):
        max_mismatches = len(part) - math.ceil(tolerance.share * len(part))
        is_witness[
            max_subs
            + part[np.argsort(word_counts[part], kind="stable")[: max_mismatches + 1]]
        ] = True
    if length >= tolerance.matches:
        # Positions outside the item never match, so they count as its rarest words.
        windows = sliding_window_view(np.pad(word_counts, max_subs), tolerance.window)
        rarest = np.argsort(windows, axis=1, kind="stable")[:, : max_subs + 1]
        is_witness[rarest + np.arange(len(windows))[:, None]] = True
    return is_witness[max_subs : max_subs + length]


def extend_seeds(
    words: np.ndarray,
    is_candidate: np.ndarray,
    positions: np.ndarray,
    seeds: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hash each seed with every candidate word fewer than ``radius`` positions away.

    Yields batches of ``(seed positions, extended seeds)``.
    """
    is_candidate = np.pad(is_candidate, radius)
    offsets = np.arange(1, 2 * radius)
    for start in range(0, len(seeds), _SEED_BATCH_SIZE):
        seed_idx, offset_idx = np.nonzero(
            is_candidate[positions[start : start + _SEED_BATCH_SIZE, None] + offsets]
        )
        seed_pos = positions[start + seed_idx]
        hashes = (seeds[start + seed_idx] + offset_idx).view(
            np.uint64
        ) * HASH_MULTIPLIER
        yield seed_pos, (hashes + words[seed_pos + offsets[offset_idx] - radius]).view(
            np.int64
        )


def index_common_seeds(
    common_seeds: DataFrame, items: DataFrame, tolerance: OverlapTolerance
) -> DataFrame:
    """Build the ``item``, ``length``, ``item_place``, ``seed`` rows that replace ``common_seeds``.

    A seed is left unchanged if no nearby word has a frequency below the seed's ``uses`` count, as
    happens in a shared passage.
    """
    radius = tolerance.longest_part

    def extend_item_seeds(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = []
            for row in batch.to_pylist():
                words = np.array(row["item_words"]).view(np.uint64)
                word_counts = np.array(row["uses"])
                positions, seeds, seed_counts = np.array(row["common"]).T
                windows = sliding_window_view(
                    np.pad(word_counts, radius, "edge"), 2 * radius + 1
                )
                has_rarer_word = windows[positions].min(axis=1) < seed_counts
                is_witness = select_witness_words(word_counts, tolerance)
                extended = extend_seeds(
                    words,
                    is_witness,
                    positions[has_rarer_word],
                    seeds[has_rarer_word],
                    radius,
                )
                entries = np.hstack(
                    [(positions[~has_rarer_word], seeds[~has_rarer_word]), *extended]
                )
                chunks.append(np.broadcast_arrays(row["item"], len(words), *entries))
            yield pa.record_batch(
                [*np.hstack(chunks)], ["item", "length", "item_place", "seed"]
            )

    seed_list = collect_list(array("item_place", "seed", "uses")).alias("common")
    affected_items = items.drop("seeds").join(
        common_seeds.groupBy("item").agg(seed_list), "item"
    )
    words = items.select("item", posexplode("item_words").alias("place", "word"))
    counts = words.groupBy("word").agg(count("*").alias("uses"), count("*").alias("n"))
    ordered_counts = sort_array(collect_list(struct("place", "n")))["n"].alias("uses")
    item_word_counts = (
        skew_left_join(words, counts, "word", "n").groupBy("item").agg(ordered_counts)
    )
    schema = "item bigint, length bigint, item_place bigint, seed bigint"
    return affected_items.join(item_word_counts, "item").mapInArrow(
        extend_item_seeds, schema
    )
