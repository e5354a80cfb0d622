"""Find benchmark items in training documents, even where some of their words were replaced.

A spaced seed hashes the words at a mask's 1 positions and ignores those at its 0 positions. The
masks are chosen so that every qualifying overlap has at least one intact seed (Kucherov, Noé
and Roytberg, "Multiseed lossless filtration", 2005). Documents and items are joined on their seeds,
and each hit gives a candidate alignment that is then verified word by word.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    col,
    count_distinct,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from orrery.llm.batches import split_batches_by_bytes, lengths_to_offsets
from orrery.llm.common_seeds import HASH_MULTIPLIER, extend_seeds, index_common_seeds
from orrery.llm.joins import SkewJoinSide, broadcast_object
from orrery.llm.tables import (
    ROW_KEY,
    cast_id,
    wrap_with_row_key,
    coalesce_to_empty,
    read_corpus_table,
    row_digest,
    to_row_keys,
)
from orrery.operators.lookup import Lookup
from orrery.sources.folders import written

FILTER_SLOTS_PER_SEED = 8
MOST_FILTER_SLOTS = 1 << 23
# Seeds shared by more items than this are common, and are combined with a rarer word for the join.
ITEMS_PER_SEED = 8

_WORD = re.compile(r"\w+")
_BATCH_BYTES = 1 << 18


class OverlapTolerance(NamedTuple):
    """Overlap thresholds and the seed masks used to detect overlaps.

    An overlap has either ``matches`` aligned matching words with at most ``substitutions``
    mismatches among them, or a fraction ``share`` of the item's words matching in position. Items
    with fewer than ``shortest_inexact`` words require a full, exact match. Raise ``shortest_item``
    if one- or two-word items are too common in ordinary text to be worth searching for.

    ``masks`` detect the first kind of overlap. The second also needs ``share_masks``, plus the
    lower-weight ``short_masks`` for items of at most ``matches`` words.
    """

    matches: int = 13
    substitutions: int = 3
    shortest_item: int = 1
    shortest_inexact: int = 8
    masks: tuple[str, ...] = ("11010111", "11100010011")
    share: float = 0.75
    share_masks: tuple[str, ...] = ("111111", "11101101", "1101100011", "1100010000111")
    short_masks: tuple[str, ...] = (
        *("1001111", "1011101", "1110011"),
        *("10110101", "10101011", "11011001"),
    )

    @property
    def window(self) -> int:
        return self.matches + self.substitutions

    @property
    def longest_part(self) -> int:
        """The maximum item length to consider for the ``share`` threshold.

        A longer item splits into parts of over ``matches`` words, and if the item meets the
        threshold, so does at least one part.
        """
        return 2 * self.matches + 1

    def masks_for(self, length: int) -> tuple[str, ...]:
        if length < self.shortest_inexact:
            return ("1" * length,)
        return (
            self.masks
            + self.share_masks
            + (self.short_masks if length <= self.matches else ())
        )

    def _finds_share_of(self, length: int) -> bool:
        """Return whether the masks detect every copy that matches ``share`` of ``length`` words."""
        masks = [int(mask, 2) for mask in self.masks_for(length)]
        window_mask = (1 << max(masks).bit_length()) - 1
        # Track copies not yet detected as (bitmap of recent matches, remaining mismatch budget).
        states = {(0, length - math.ceil(self.share * length))}
        for _ in range(length):
            next_states = (
                (bits << 1 & window_mask | is_match, budget - 1 + is_match)
                for bits, budget in states
                for is_match in ((0, 1) if budget else (1,))
            )
            states = {
                state
                for state in next_states
                if all(state[0] & mask != mask for mask in masks)
            }
        return not states

    def is_lossless(self) -> bool:
        """Return whether the masks detect every overlap, wherever its mismatches fall."""
        mask_pattern = re.compile(
            "|".join(mask.replace("0", ".") for mask in self.masks)
        )
        overlaps = (
            "".join("0" if i in mismatches else "1" for i in range(self.window)).strip(
                "0"
            )
            for mismatches in combinations(range(self.window), self.substitutions)
        )
        lengths = range(
            min(self.shortest_inexact, self.matches + 1), self.longest_part + 1
        )
        return all(map(mask_pattern.search, overlaps)) and all(
            map(self._finds_share_of, lengths)
        )


def word_hashes(text: str) -> np.ndarray:
    """Hash each word in ``text`` after NFKC normalization and case folding."""
    words = _WORD.findall(unicodedata.normalize("NFKC", text).casefold())
    return np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, words)), np.uint64, len(words)
    )


def spaced_seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """Compute the spaced seed hash at each position where the mask fits within ``words``."""
    num_positions = max(0, len(words) - len(mask) + 1)
    seeds = np.full(num_positions, int(mask, 2), np.uint64)
    for offset in (i for i, bit in enumerate(mask) if bit == "1"):
        seeds *= HASH_MULTIPLIER
        seeds += words[offset : offset + num_positions]
    return seeds.view(np.int64)


class SeedBloomFilter:
    """A Bloom filter over the benchmark's seeds, with at most ``MOST_FILTER_SLOTS`` 64-bit slots.

    It prunes nearly all corpus seeds before the join. If a large benchmark saturates the filter,
    the extra false positives make the join larger but do not change the result.
    """

    # A seed's low bits select a slot, and the six bits at each of these offsets select a bit in it.
    _SHIFTS = (34, 40, 46, 52, 58)

    def __init__(self, seeds: DataFrame):
        num_slots = min(
            MOST_FILTER_SLOTS, 1 << (FILTER_SLOTS_PER_SEED * seeds.count()).bit_length()
        )
        bits = " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {n}) & 63))" for n in self._SHIFTS
        )
        slots = seeds.groupBy(col("seed").bitwiseAND(num_slots - 1)).agg(
            bit_or(expr(bits))
        )
        positions, values = (column.to_numpy() for column in slots.toArrow().columns)
        self._slots = np.zeros(num_slots, np.int64)
        self._slots[positions] = values

    def admitted(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of the seeds that may be in the benchmark."""
        slots = self._slots[seeds & (len(self._slots) - 1)]
        indices = np.flatnonzero(slots)
        for shift in self._SHIFTS:
            indices = indices[slots[indices] >> (seeds[indices] >> shift & 63) & 1 == 1]
        return indices


def _prepare_benchmark_items(
    benchmark: DataFrame, tolerance: OverlapTolerance
) -> DataFrame:
    """Return the ``item`` key, ``item_words`` and per-mask ``seeds`` of each distinct text."""

    def hash_items(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", limit=_BATCH_BYTES):
            items = [word_hashes(text) for text in batch["text"].to_pylist()]
            seeds = [
                [
                    spaced_seeds(words, mask)
                    for mask in tolerance.masks_for(len(words) or 1)
                ]
                for words in items
            ]
            list_type = pa.list_(pa.int64())
            yield pa.record_batch(
                {
                    "item": batch["item"],
                    "item_words": pa.array(
                        [words.view(np.int64) for words in items], list_type
                    ),
                    "seeds": pa.array(seeds, pa.list_(list_type)),
                }
            )

    texts = benchmark.select(_item_key(), coalesce_to_empty("text")).distinct()
    schema = "item bigint, item_words array<bigint>, seeds array<array<bigint>>"
    items = texts.mapInArrow(hash_items, schema)
    return items.where(F.size("item_words") >= tolerance.shortest_item)


def _item_key() -> Column:
    return xxhash64(coalesce_to_empty("text")).alias("item")


class _SeedPrefilter:
    """Finds a text's candidate benchmark seeds and the spans that their items could cover."""

    def __init__(
        self,
        items: DataFrame,
        seeds: DataFrame,
        common_seeds: Lookup,
        tolerance: OverlapTolerance,
    ):
        # Bucket items by length in factors of eight, so a long item widens only its bucket's spans.
        bucket = expr("greatest(length(bin(length)) - 5, 0) div 3")
        lengths = items.select(F.size("item_words").alias("length"))
        capped_length = least(
            "length", lit(max(tolerance.matches + 1, tolerance.shortest_inexact))
        )
        length_stats = sorted(
            lengths.groupBy(bucket, capped_length).max("length").collect()
        )
        self._masks = sorted(
            {mask for _, size, _ in length_stats for mask in tolerance.masks_for(size)}
        )
        (_, base_radius), *longer_buckets = {
            b: max_length for b, _, max_length in length_stats
        }.items() or [(0, 0)]
        self._reach = max(base_radius, tolerance.window)
        self._part = tolerance.longest_part
        self._longer = [
            (max_length, SeedBloomFilter(seeds.where(bucket == b)))
            for b, max_length in longer_buckets
        ]
        self._seeds = SeedBloomFilter(
            seeds.select("seed").union(common_seeds.rows.select("seed"))
        )
        self._common = SeedBloomFilter(common_seeds.rows) if common_seeds.size else None

    def plain_hits(self, words: np.ndarray) -> np.ndarray:
        """Return the positions and values of seeds that pass the Bloom filter, as two rows."""
        hits = [np.empty((2, 0), np.int64)]
        for mask in self._masks:
            seeds = spaced_seeds(words, mask)
            indices = self._seeds.admitted(seeds)
            hits.append((indices, seeds[indices]))
        return np.hstack(hits)

    def stretches(
        self, words: np.ndarray
    ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Yield ``(start, end, seeds, positions)`` for each span that may contain benchmark items.

        An item may produce only one seed hit, so each span is padded to fit the whole item.
        """
        hits = [self.plain_hits(words)]
        if self._common and len(indices := self._common.admitted(hits[0][1])):
            is_candidate = np.ones(len(words), bool)
            for positions, seeds in extend_seeds(
                words, is_candidate, *hits[0][:, indices], self._part
            ):
                indices = self._seeds.admitted(seeds)
                hits.append((positions[indices], seeds[indices]))
        positions, seeds = np.hstack(hits)
        radii = np.full(len(positions), self._reach)
        for max_length, bucket_filter in self._longer:
            radii[bucket_filter.admitted(seeds)] = max_length
        order = np.argsort(positions - radii, kind="stable")
        starts = (positions - radii)[order]
        ends = np.maximum.accumulate((positions + radii)[order])
        split_points = np.flatnonzero(starts[1:] > ends[:-1]) + 1
        for low, high in pairwise([0, *split_points, len(order)] if len(order) else []):
            span_indices = order[low:high]
            yield max(0, starts[low]), ends[high - 1], seeds[span_indices], positions[
                span_indices
            ]


def _extract_candidate_excerpts(
    documents: DataFrame, prefilter: _SeedPrefilter
) -> DataFrame:
    """Extract the document excerpts around seeds that pass the prefilter.

    Each row has an excerpt's ``start`` offset, ``words``, ``seeds`` and seed positions (``places``).
    """
    prefilter_broadcast = broadcast_object(documents.sparkSession, prefilter)
    scalar_fields = {name: pa.int64() for name in ("doc_id", "digest", "start")}
    list_fields = {name: pa.list_(pa.int64()) for name in ("words", "seeds", "places")}
    schema = pa.schema(scalar_fields | list_fields)

    def extract_excerpts(batch: pa.RecordBatch) -> Iterator[dict]:
        texts = [word_hashes(text) for text in batch["text"].to_pylist()]
        # A single pass over the whole batch rules out nearly all of its documents.
        hits, _ = prefilter_broadcast.value.plain_hits(np.concatenate(texts))
        ends = lengths_to_offsets([len(words) for words in texts])[1:]
        for row in np.unique(np.searchsorted(ends, hits, "right")):
            for start, end, seeds, positions in prefilter_broadcast.value.stretches(
                texts[row]
            ):
                yield {
                    "doc_id": batch["doc_id"][row].as_py(),
                    "digest": batch["digest"][row].as_py(),
                    "start": start,
                    "words": texts[row][start:end].view(np.int64),
                    "seeds": seeds,
                    "places": positions,
                }

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", limit=_BATCH_BYTES):
            yield pa.RecordBatch.from_pylist(list(extract_excerpts(batch)), schema)

    texts = documents.select(cast_id("doc_id"), row_digest(), coalesce_to_empty("text"))
    return texts.mapInArrow(scan_batches, from_arrow_schema(schema))


def _verified(alignments: DataFrame, tolerance: OverlapTolerance) -> DataFrame:
    """Verify each excerpt against the item aligned at word offset ``shift`` of its document."""
    compared = alignments.selectExpr(
        "doc_id",
        "digest",
        "item",
        "size(item_words) AS item_length",
        f"least({tolerance.matches}, size(item_words)) AS needed",
        """array_compact(transform(
            aligned, (word, i) -> if(word = item_words[int(first - shift + i)], first + i, null)
        )) AS equal""",
    )
    # Indices into `equal` at which a window with enough matching words starts.
    window_starts = f"""array_compact(transform(
        equal, (at, i) -> if(get(equal, i + needed - 1) - at < {tolerance.window}, i, null)
    ))"""
    meets_share = f"size(equal) >= {tolerance.share}D * item_length"
    overlap_bounds = f"""inline(transform(array({window_starts}), d -> struct(
        if({meets_share}, 0, array_min(d)), if({meets_share}, size(equal), array_max(d) + needed)
    )))"""
    return (
        compared.selectExpr("*", f"{overlap_bounds} AS (low, high)")
        .where("low IS NOT NULL")
        .selectExpr(
            "doc_id",
            "digest",
            "item",
            "bigint(high - low) AS matched_words",
            "bigint(item_length) AS item_words",
            "equal[low] AS start_word",
            "equal[high - 1] + 1 AS end_word",
        )
    )


def _compute_overlaps(
    documents: DataFrame, benchmark: DataFrame, tolerance: OverlapTolerance
) -> DataFrame:
    if not tolerance.is_lossless():
        raise ValueError(
            "these masks would miss some of the overlaps that are asked for"
        )
    items = written(_prepare_benchmark_items(benchmark, tolerance))
    seeds = items.select("item", F.size("item_words").alias("length"), explode("seeds"))
    seeds = seeds.select(
        "item", "length", posexplode("col").alias("item_place", "seed")
    )
    seed_counts = seeds.groupBy("seed").agg(count_distinct("item").alias("uses"))
    common_seeds = Lookup(seed_counts.where(col("uses") > ITEMS_PER_SEED), ["seed"])
    if common_seeds.size:
        extended_seeds = index_common_seeds(
            common_seeds.inner_join(seeds), items, tolerance
        )
        seeds = written(common_seeds.others(seeds).unionByName(extended_seeds))
    excerpts = written(
        _extract_candidate_excerpts(
            documents, _SeedPrefilter(items, seeds, common_seeds, tolerance)
        )
    )
    excerpt_key = [*ROW_KEY, "start"]
    hits = to_row_keys(excerpts, "start", "seeds", "places").select(
        *excerpt_key, inline(arrays_zip("seeds", "places")).alias("seed", "place")
    )
    shifts = (
        SkewJoinSide(seeds, lit(96))
        .join(hits, ["seed"], excerpt_key)
        .selectExpr(*excerpt_key, "item", "length", "place - item_place AS shift")
        .distinct()
    )
    alignments = (
        shifts.join(to_row_keys(excerpts, "start", "doc_id", "words"), excerpt_key)
        .withColumn("first", greatest("shift", "start"))
        .withColumn(
            "aligned",
            expr("slice(words, int(first - start + 1), int(shift + length - first))"),
        )
        .drop("words")
    )
    item_words = SkewJoinSide(items.drop("seeds"), 8 * F.size("item_words") + 96)
    return _verified(item_words.join(alignments, ["item"], excerpt_key), tolerance)


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: OverlapTolerance = OverlapTolerance(),
) -> DataFrame:
    """Return one row per overlapping ``doc_id`` and ``item_id`` pair, omitting clean documents.

    Each row describes the best alignment: ``matched_words`` out of ``item_words``, spanning the
    document from ``start_word`` (inclusive) to ``end_word`` (exclusive). Ties go to the earliest
    alignment. The corpus is scanned once, and only excerpts around candidate hits are shuffled.

    Null and empty texts on either side never match, and long texts are not truncated. Null is a
    valid id, and rows that share an id are reported as one. Other columns are ignored, and the
    result is empty if either input is empty.
    """
    item_ids = SkewJoinSide(
        benchmark.select(_item_key(), cast_id("item_id")).distinct(), lit(64)
    )
    overlaps = item_ids.join(
        _compute_overlaps(documents, benchmark, tolerance), ["item"], ["digest"]
    )
    detail_cols = ["start_word", "end_word", "matched_words", "item_words"]
    best_alignment = F.min(struct(-col("matched_words"), *detail_cols)).alias("best")
    pairs = overlaps.groupBy("doc_id", "item_id").agg(best_alignment)
    return pairs.select("doc_id", "item_id", *(f"best.{name}" for name in detail_cols))


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: OverlapTolerance = OverlapTolerance(),
) -> DataFrame:
    """Drop rows whose own text overlaps an item (see :func:`find_overlaps`), keeping all columns."""
    contaminated_keys = to_row_keys(
        _compute_overlaps(documents, benchmark, tolerance)
    ).distinct()
    return (
        Lookup(contaminated_keys, ROW_KEY)
        .others(wrap_with_row_key(documents))
        .select("row.*")
    )


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Report documents that contain benchmark items, with the item and position of each overlap."""
    documents, benchmark = (
        read_corpus_table(spark, folder, n) for n in ("documents", "benchmark")
    )
    return find_overlaps(documents, benchmark)
