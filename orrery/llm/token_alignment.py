"""Align the output of two tokenizers and count aligned token id pairs across the corpus.

The counts map one vocabulary to another for model distillation or embedding transfer. Two tokens
are linked if their byte ranges overlap, and the count of an id pair is its document frequency.

There are about as many links as tokens, so links are never materialized as rows. Tasks partition
them by the low bits of the first id and spill them as compressed runs (``pair_runs``). A multi-pass
heap merge counts each pair, and the runs are then streamed against those totals to compute
per-document metrics.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from orrery.llm.batches import split_batches_by_bytes, lengths_to_offsets, utf8_bytes
from orrery.llm.joins import broadcast_object
from orrery.llm.pair_runs import (
    ID_BITS,
    MOST_RADIX_BITS,
    PLACE_BITS,
    PairTotals,
    link_keys,
    merge_pair_counts,
    spill_runs,
)
from orrery.llm.tables import cast_id, coalesce_to_empty, read_corpus_table
from orrery.llm.tokenizer import BATCH_BYTES, DEFAULT_FILE
from orrery.llm.tokenizer_pair import TokenizerPair, TokenBatch
from orrery.sources.folders import written

PIECES_FILE = "piece_bpe_32k.model"
RADIX_BITS = 5
# Number of buffered links (8 bytes each) at which a task spills.
SPILL_LINKS = 1 << 21
# Approximate number of runs per merge and per replica of the totals, respectively.
FAN_IN = 64
RUNS_PER_LANE = 128

_DOCUMENT = ["spill", "place"]
_SIZES = ["n_a", "n_b", "n_groups", "n_links"]
# Each spill contains one row per document and one row per run.
_SPILLS = pa.schema(
    {
        **dict.fromkeys([*_DOCUMENT, "doc_id", *_SIZES], pa.int64()),
        "groups_sha256": pa.string(),
        "radix": pa.int64(),
        **dict.fromkeys(["tally", "postings"], pa.list_(pa.binary())),
    }
)
# Runs are stored as large rows, so use small row groups to limit reader memory.
_RUN_FILE_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.enable.dictionary": "false",
}


def _build_id_labels(vocab_size: int) -> pa.Array:
    """Format every id with each delimiter: ``,`` (next id), ``|`` (side end), ``;`` (group end)."""
    return pa.array(
        [f"{n}{sep}" for n in range(vocab_size) for sep in ",|;"], pa.large_string()
    )


def _align(
    a: TokenBatch, b: TokenBatch, labels: pa.Array
) -> tuple[np.ndarray, np.ndarray, dict]:
    """Return the A and B token ids of every link in a batch, plus per-document metrics.

    A token boundary on either side ends a link. A boundary shared by both sides also ends a group.
    """
    end_flags = np.zeros(a.ends.max(initial=0) + 1, np.uint8)
    end_flags[a.ends] = 1
    end_flags[b.ends] |= 2
    boundaries = np.flatnonzero(end_flags)
    side_flags = end_flags[boundaries]
    a_idx = lengths_to_offsets(side_flags & 1)[:-1]
    b_idx = lengths_to_offsets(side_flags >> 1)[:-1]
    group_ends = np.flatnonzero(side_flags == 3)
    link_offsets = np.searchsorted(a_idx, a.offsets)

    side_sizes = np.diff([a_idx[group_ends], b_idx[group_ends]], prepend=-1).T.ravel()
    is_a = np.repeat(np.tile([True, False], len(group_ends)), side_sizes)
    label_idx = np.empty(len(is_a), np.uint32)
    label_idx[is_a], label_idx[~is_a] = 3 * a.ids, 3 * b.ids
    label_idx[np.cumsum(side_sizes) - 1] += np.tile(np.uint32([1, 2]), len(group_ends))
    serialized, offsets = utf8_bytes(labels.take(label_idx))
    bounds = pairwise(offsets[a.offsets + b.offsets].tolist())
    metrics = {
        "n_a": np.diff(a.offsets),
        "n_b": np.diff(b.offsets),
        "n_groups": np.diff(np.searchsorted(group_ends, link_offsets)),
        "n_links": np.diff(link_offsets),
        "groups_sha256": [
            sha256(serialized[i : j - 1]).hexdigest() if i < j else ""
            for i, j in bounds
        ],
    }
    return a.ids[a_idx], b.ids[b_idx], metrics


def _build_spill_batch(size: int, spill_id: int, **columns) -> pa.RecordBatch:
    columns["spill"] = np.full(size, spill_id)
    arrays = [
        pa.array(columns.get(field.name, [None] * size), field.type)
        for field in _SPILLS
    ]
    return pa.record_batch(arrays, _SPILLS)


def _generate_spills(
    batches: Iterable[pa.RecordBatch], tokenizers: TokenizerPair, radix_bits: int
) -> Iterator[pa.RecordBatch]:
    vocab_size = max(map(len, tokenizers.spellings))
    if vocab_size > 1 << ID_BITS:
        raise ValueError(f"a vocabulary may have {1 << ID_BITS} ids at most")
    labels = _build_id_labels(vocab_size)
    doc_threshold = 1 << PLACE_BITS - 1
    spill_id, keys, n_docs = TaskContext.get().partitionId() << 32, [], 0

    def emit_runs() -> Iterator[pa.RecordBatch]:
        for radix, counts, postings in spill_runs(np.concatenate(keys)) if keys else ():
            yield _build_spill_batch(
                1, spill_id, radix=[radix], tally=[counts], postings=[postings]
            )

    slices = (
        batch[i : i + doc_threshold]
        for batch in batches
        for i in range(0, len(batch), doc_threshold)
    )
    for batch in split_batches_by_bytes(slices, "text", limit=BATCH_BYTES):
        a_ids, b_ids, metrics = _align(*tokenizers.encode(batch["text"]), labels)
        positions = n_docs + np.arange(len(batch))
        yield _build_spill_batch(
            len(batch), spill_id, place=positions, doc_id=batch["doc_id"], **metrics
        )
        keys.append(
            link_keys(
                a_ids, b_ids, np.repeat(positions, metrics["n_links"]), radix_bits
            )
        )
        n_docs += len(batch)
        if sum(map(len, keys)) >= SPILL_LINKS or n_docs >= doc_threshold:
            yield from emit_runs()
            spill_id, keys, n_docs = spill_id + 1, [], 0
    yield from emit_runs()


def _merge_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("spill"), lit(n_buckets)).alias("lane")


def _merge_runs(runs: DataFrame, n_spills: int) -> DataFrame:
    """Merge runs into one ``tally`` per ``radix``. Each pass divides the run count by ``FAN_IN``."""

    def merge(group: pa.Table) -> pa.Table:
        pages = [*merge_pair_counts(group["tally"].to_pylist())]
        return pa.table(
            {"radix": group["radix"][:1], "lane": group["lane"][:1], "tally": [pages]}
        )

    n_buckets = -(-n_spills // FAN_IN)
    counts_df = runs.select("radix", _merge_bucket(n_buckets), "tally")
    while True:
        counts_df = counts_df.groupBy("radix", "lane").applyInArrow(
            merge, counts_df.schema
        )
        if n_buckets == 1:
            return written(counts_df.drop("lane"), _RUN_FILE_OPTIONS)
        counts_df = counts_df.withColumn("lane", expr(f"lane div {FAN_IN}"))
        n_buckets = -(-n_buckets // FAN_IN)


def _lookup_pair_totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Look up each run's pairs in the totals for its radix and yield per-document contributions.

    The totals row, marked by a null ``spill``, must precede the runs for that radix.
    """
    for batch in batches:
        for row_idx in range(len(batch)):
            (run,) = batch.slice(row_idx, 1).to_pylist()
            if run["spill"] is None:
                totals = PairTotals(run["tally"])
            else:
                contributions = totals.contributions(run["tally"], run["postings"])
                spill_ids = np.full(len(contributions[0]), run["spill"])
                yield pa.record_batch(
                    [spill_ids, *contributions], [*_DOCUMENT, "n_best", "count_sum"]
                )


class TokenAlignment(NamedTuple):
    """Alignment result: materialized spill ``rows``, the number of ``spills`` and merged ``totals``."""

    rows: DataFrame
    spills: int
    totals: DataFrame

    def pair_counts(self) -> DataFrame:
        """Return each linked ``a_id``/``b_id`` pair with its ``documents`` count and ``is_best`` flag."""

        def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for totals in (
                PairTotals(pages.as_py())
                for batch in batches
                for pages in batch["tally"]
            ):
                columns = [
                    *np.divmod(totals.pairs, 1 << ID_BITS),
                    totals.counts,
                    totals.is_best,
                ]
                yield pa.record_batch(columns, ["a_id", "b_id", "documents", "is_best"])

        schema = "a_id bigint, b_id bigint, documents bigint, is_best boolean"
        return self.totals.mapInArrow(unpack, schema)

    def per_document(self) -> DataFrame:
        """Return ``doc_id`` and alignment metrics for each input row.

        ``n_a`` and ``n_b`` count tokens, ``n_groups`` counts spans between shared token boundaries,
        and ``n_links`` counts links. ``n_best`` counts links whose pair is the most frequent for
        its first id, including ties, and ``count_sum`` sums the pair counts of all links.
        ``groups_sha256`` hashes the groups serialized as ``a1,a2|b1;a3|b2,b3``, and is empty if the
        document has no tokens.
        """
        n_buckets = -(-self.spills // RUNS_PER_LANE)
        runs_df = self.rows.where("radix IS NOT NULL")
        replicated_totals_df = self.totals.withColumn(
            "lane", expr(f"explode(sequence(0L, {n_buckets - 1}L))")
        )
        contributions_df = (
            runs_df.select(
                "radix", _merge_bucket(n_buckets), "spill", "tally", "postings"
            )
            .unionByName(replicated_totals_df, allowMissingColumns=True)
            .repartition("radix", "lane")
            .sortWithinPartitions("radix", "lane", "spill")
            .mapInArrow(
                _lookup_pair_totals,
                "spill bigint, place bigint, n_best bigint, count_sum bigint",
            )
            .groupBy(_DOCUMENT)
            .agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
        )
        return (
            self.rows.where("place IS NOT NULL")
            .join(contributions_df, _DOCUMENT, "left")
            .fillna(0, ["n_best", "count_sum"])
            .select("doc_id", *_SIZES, "n_best", "count_sum", "groups_sha256")
        )


def align_tokenizers(
    documents: DataFrame,
    byte_level: str | None = None,
    pieces: str | None = None,
    radix_bits: int = RADIX_BITS,
) -> TokenAlignment:
    """Align byte-level ``.json`` (A) and ``.model`` (B) tokenizers on each space-prefixed ``text``.

    Tokenizer paths default to files in ``TOKENIZER_DIR``. Text is read once and never shuffled.
    Merge and bucket sizes do not grow with the corpus, even if pair frequencies are skewed.

    Text that is null, empty or does not round-trip through both tokenizers produces no tokens.
    Long text is not truncated. Every row counts as a document, even with a null or duplicate id.
    Other columns are ignored, and empty input returns no rows.
    """
    if not 0 <= radix_bits <= MOST_RADIX_BITS:
        raise ValueError(f"a radix has 0 to {MOST_RADIX_BITS} bits")
    files = (byte_level, DEFAULT_FILE), (pieces, PIECES_FILE)
    paths = (
        path or os.path.join(os.environ["TOKENIZER_DIR"], name) for path, name in files
    )
    broadcast_tokenizers = broadcast_object(
        documents.sparkSession, TokenizerPair(*paths)
    )

    def spill_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _generate_spills(batches, broadcast_tokenizers.value, radix_bits)

    texts_df = documents.select(cast_id("doc_id"), coalesce_to_empty("text"))
    spills_df = written(
        texts_df.mapInArrow(spill_partition, from_arrow_schema(_SPILLS)),
        _RUN_FILE_OPTIONS,
    )
    n_spills = spills_df.where("place = 0").count() or 1
    return TokenAlignment(
        spills_df, n_spills, _merge_runs(spills_df.where("radix IS NOT NULL"), n_spills)
    )


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document alignment and pair frequency metrics for the two default tokenizers."""
    return align_tokenizers(
        read_corpus_table(spark, folder, "documents")
    ).per_document()
