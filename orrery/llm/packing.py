"""Pack examples into training sequences under limits on tokens, segments and loss tokens.

This is vector bin packing with the dot-product heuristic (Panigrahy, Talwar, Uyeda and Wieder,
"Heuristics for Vector Bin Packing", 2011). Sequences are filled one at a time. Among the examples
that fit, each step picks the one whose demand vector has the largest weighted dot product with the
remaining capacity.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from orrery.llm.batches import split_batches_by_bytes
from orrery.llm.tables import cast_id, coalesce_to_empty, read_corpus_table
from orrery.llm.tokenizer import Encoder, broadcast_encoder
from orrery.sources.metrics import compute_metrics

END_ID = 1
PAD_ID = 0
POOL_BYTES = 2 << 20
# A pool that exceeds either limit is packed in multiple batches (lots).
LOT_EXAMPLES = 4096
LOT_TOKENS = 1 << 22
# Plain documents can be split anywhere, so at most this many tokens are left unused per sequence.
DOCUMENT_GAP = 16

# Sequence rows are large, so use small row groups to limit writer and reader memory.
_SEQUENCE_FILE_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.enable.dictionary": "false",
}
_PIECE_FIELDS = ("doc_id", "start", "length", "loss_tokens", "doc_tokens", "offset")
_SEQUENCES = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(pa.struct({name: pa.int64() for name in _PIECE_FIELDS})),
    }
)


class SequenceLimits(NamedTuple):
    """Capacity limits for a single sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048


class Piece(NamedTuple):
    """A contiguous token span of an example. Its last ``loss_tokens`` contribute to the loss."""

    example: int
    start: int
    length: int
    loss_tokens: int

    @property
    def demand(self) -> tuple[int, int, int]:
        return self.length, 1, self.loss_tokens

    def cut(self, tokens: int, loss_tokens: int) -> tuple[Piece, Piece]:
        """Split into the longest prefix within both limits and the rest. Either may be empty."""
        prompt_length = self.length - self.loss_tokens
        length = min(self.length, tokens, prompt_length + loss_tokens)
        head_loss_tokens = max(0, length - prompt_length)
        tail = (
            self.start + length,
            self.length - length,
            self.loss_tokens - head_loss_tokens,
        )
        return Piece(self.example, self.start, length, head_loss_tokens), Piece(
            self.example, *tail
        )


class _Example(NamedTuple):
    pool: int
    doc_id: int | None
    ids: np.ndarray
    loss_tokens: int


def place_pieces(
    examples: Iterable[Piece], limits: SequenceLimits, max_gap: int | None = None
) -> Iterator[list[Piece]]:
    """Yield the pieces of each packed sequence. See :func:`pack_examples` for splitting rules."""
    pieces = []
    for tail in examples:
        while tail.length:
            head, tail = tail.cut(limits.tokens, limits.loss_tokens)
            if head.length == limits.tokens:
                yield [head]
            else:
                pieces.append(head)
    demands = (
        np.array([piece.demand for piece in pieces], float).reshape(-1, 3).T.copy()
    )
    capacity = np.array(limits, float)
    # Normalize each dimension by its limit, and weight it by its scarcity in this batch.
    weights = demands.sum(axis=1) / capacity**3
    pending = np.ones(len(pieces), bool)
    while pending.any():
        remaining, sequence = capacity.copy(), []
        while remaining[0] and remaining[1] and pending.any():
            scores = np.where(pending, (weights * remaining) @ demands, -1)
            fits = pending & (demands <= remaining[:, None]).all(axis=0)
            if fits.any():
                scores[~fits] = -1
            elif max_gap is None or remaining[0] <= max_gap:
                break
            best_idx = scores.argmax()
            head, pieces[best_idx] = pieces[best_idx].cut(
                int(remaining[0]), int(remaining[2])
            )
            if not head.length:
                break
            demands[:, best_idx], pending[best_idx] = (
                pieces[best_idx].demand,
                pieces[best_idx].length > 0,
            )
            remaining -= head.demand
            sequence.append(head)
        yield sequence


def pack_examples(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
    max_gap: int | None = None,
    tokenizer: str | None = None,
    end_id: int = END_ID,
    pad_id: int = PAD_ID,
) -> DataFrame:
    """Return one row per packed sequence: ``sequence_id``, ``n_tokens``, ``ids`` and ``pieces``.

    An example consists of the tokens of the column named by ``prompt``, which are masked from the
    loss, followed by the tokens of ``text`` and ``end_id``, which are not. It is split only if it
    exceeds a limit on its own or, when ``max_gap`` is set, to fill a gap larger than that. ``ids``
    holds little-endian 32-bit token ids, padded to the token limit unless the token count is a
    power of two. Each piece records its ``doc_id``, its ``start`` within the example's
    ``doc_tokens``, its ``length``, its ``offset`` in the sequence, and its number of trailing
    ``loss_tokens``.

    A single shuffle hash-partitions the examples into pools of about ``POOL_BYTES``, which mixes
    the sources and makes the result independent of input partitioning and task retries.
    Sequence ids are unique but not consecutive.

    A null text or prompt is treated as empty, so every example has at least its end token. All rows
    are packed, including those with null or duplicate ids; ties are broken by lowest hash.
    Other columns are ignored, and an empty table produces no rows.
    """
    if min(limits) < 1:
        raise ValueError("every limit must be at least 1")
    encoder = broadcast_encoder(examples.sparkSession, tokenizer)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = _encode(batches, encoder.value, end_id)
        for pool, pool_examples in groupby(encoded, lambda example: example.pool):
            next_id = pool << 32
            for batch in _batch_examples(
                pool_examples, max(1, limits.tokens - (max_gap or 0))
            ):
                unsplit_pieces = [
                    Piece(i, 0, len(ex.ids), ex.loss_tokens)
                    for i, ex in enumerate(batch)
                ]
                rows = [
                    _build_sequence_row(
                        next_id + i, pieces, batch, limits.tokens, pad_id
                    )
                    for i, pieces in enumerate(
                        place_pieces(unsplit_pieces, limits, max_gap)
                    )
                ]
                next_id += len(rows)
                yield pa.RecordBatch.from_pylist(rows, _SEQUENCES)

    prompt_col = coalesce_to_empty(prompt) if prompt else lit("")
    input_df = examples.select(
        cast_id("doc_id"), prompt_col.alias("prompt"), coalesce_to_empty("text")
    )
    row_sizes = input_df.selectExpr(
        "octet_length(prompt) + octet_length(text) + 8L AS size"
    )
    num_pools = -(-(compute_metrics(row_sizes, "sum(size)")[0] or 1) // POOL_BYTES)
    num_partitions = min(
        num_pools, _task_count(examples.sparkSession, num_pools * POOL_BYTES)
    )
    partitioned_df = (
        input_df.withColumn("digest", xxhash64("doc_id", "prompt", "text"))
        .withColumn("pool", pmod("digest", lit(num_pools)))
        .repartitionById(num_partitions, (col("pool") % num_partitions).cast("int"))
        .sortWithinPartitions("pool", "digest")
    )
    return partitioned_df.mapInArrow(pack_partition, from_arrow_schema(_SEQUENCES))


def _task_count(spark: SparkSession, total_bytes: int) -> int:
    """Return a task count that uses all cores and keeps each task within ``maxPartitionBytes``."""
    setting = spark.conf.get("spark.sql.files.maxPartitionBytes").lower()
    amount, unit = re.match(r"\s*([0-9]+)([kmgtp]?)", setting).groups()
    max_partition_bytes = int(amount) << 10 * " kmgtp".index(unit)
    return max(
        spark.sparkContext.defaultParallelism, -(-total_bytes // max_partition_bytes)
    )


def _encode(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[_Example]:
    for batch in split_batches_by_bytes(batches, "prompt", "text"):
        encoded = encoder.encode(batch["prompt"]), encoder.encode(batch["text"], end_id)
        prompts, completions = (
            np.split(ids, np.cumsum(lengths[:-1])) for ids, lengths in encoded
        )
        rows = zip(
            batch["pool"].to_pylist(), batch["doc_id"].to_pylist(), prompts, completions
        )
        for pool, doc_id, prompt, completion in rows:
            yield _Example(
                pool, doc_id, np.concatenate([prompt, completion]), len(completion)
            )


def _batch_examples(
    examples: Iterable[_Example], seq_length: int
) -> Iterator[list[_Example]]:
    """Group examples into batches. A full batch still accepts those that fit its last sequence."""
    batch, num_tokens = [], 0
    for example in examples:
        is_full = len(batch) >= LOT_EXAMPLES or num_tokens >= LOT_TOKENS
        if is_full and len(example.ids) > -num_tokens % seq_length:
            yield batch
            batch, num_tokens = [], 0
        batch.append(example)
        num_tokens += len(example.ids)
    yield batch


def _build_sequence_row(
    sequence_id: int,
    pieces: list[Piece],
    examples: list[_Example],
    seq_length: int,
    pad_id: int,
) -> dict:
    ids = np.full(seq_length, pad_id, "<u4")
    entries = []
    offset = 0
    for example_idx, start, length, loss_tokens in pieces:
        example = examples[example_idx]
        ids[offset : offset + length] = example.ids[start : start + length]
        entries.append(
            (example.doc_id, start, length, loss_tokens, len(example.ids), offset)
        )
        offset += length
    ids = ids[:offset] if offset.bit_count() == 1 else ids
    return {
        "sequence_id": sequence_id,
        "n_tokens": offset,
        "ids": ids.tobytes(),
        "pieces": entries,
    }


def piece_digests(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with a CRC-32 of its packed token ids."""
    return sequences.select("sequence_id", "ids", inline("pieces")).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(substring(ids, int(4 * offset + 1), int(4 * length))) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def pack_documents(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Pack plain documents into 2,048-token sequences without loss masking, and return the pieces.

    A sequence may hold any number of documents, so short ones do not force padding. If ``path`` is
    set, the sequences are written to that new Parquet directory and the pieces are read from it.
    """
    sequences = pack_examples(
        documents,
        SequenceLimits(segments=SequenceLimits().tokens),
        max_gap=DOCUMENT_GAP,
    )
    if path is not None:
        sequences.write.options(**_SEQUENCE_FILE_OPTIONS).parquet(
            str(path), compression="zstd"
        )
        sequences = documents.sparkSession.read.schema(sequences.schema).parquet(
            str(path)
        )
    return piece_digests(sequences)


def packed_document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents in ``folder`` and return the sequence and offset of every piece."""
    return pack_documents(read_corpus_table(spark, folder, "documents"))
