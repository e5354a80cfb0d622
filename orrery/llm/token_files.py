"""Read and write token ids as compressed byte or bit planes with a chunk index.

The high bits of token ids vary far less than the low bits, so grouping bits by position improves
compression. The output folder contains two Parquet tables, written with Spark's normal commit
protocol:

``chunks``
    One row per chunk of consecutive whole documents, with their ``doc_ids`` and ``lengths``. Token
    ids are split into blocks of ``block_ids`` ids; the last block may be shorter. ``blocks`` stores
    each block's planes of ``plane_bits`` bits, least significant first, each as one zstandard frame
    with a checksum. Planes above a block's highest set bit are omitted.
``index``
    One row per chunk, keyed by ``shard`` and ``chunk``, with its ``start`` offset in the global
    token stream, ``n_tokens``, first and last document ids, and ``stored_bytes``. Written last.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from orrery.llm.batches import (
    balanced_ranges,
    split_batches_by_bytes,
    lengths_to_offsets,
)
from orrery.llm.tables import cast_id, coalesce_to_empty, read_corpus_table, row_digest
from orrery.llm.tokenizer import broadcast_encoder
from orrery.operators.lookup import Lookup
from orrery.sources.folders import create_scratch_folder

END_ID = 2
BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 18
COMPRESSION_LEVEL = 3

_CHUNK_SCHEMA = """shard int, chunk int, shard_offset bigint, n_tokens bigint, stored_bytes bigint,
    doc_ids array<bigint>, lengths array<bigint>,
    block_ids int, plane_bits int, blocks array<array<binary>>"""
# Rows are large and already compressed. Small row groups limit reader memory.
_CHUNK_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


def to_planes(block: np.ndarray, plane_bits: int) -> list[np.ndarray]:
    """Transpose token ids into byte or bit planes, up to the highest set bit in the block."""
    shifts = range(0, int(block.max()).bit_length(), plane_bits)
    planes = [(block >> shift).astype(np.uint8) for shift in shifts]
    return planes if plane_bits == 8 else [np.packbits(plane & 1) for plane in planes]


def from_planes(planes: Sequence[bytes], plane_bits: int, size: int) -> np.ndarray:
    block = np.zeros(size, "<u4")
    for plane_idx, plane in enumerate(planes):
        values = np.frombuffer(plane, np.uint8)
        values = values if plane_bits == 8 else np.unpackbits(values, count=size)
        block |= values.astype("<u4") << (plane_idx * plane_bits)
    return block


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
    plane_bits: int = 8,
    block_ids: int = BLOCK_IDS,
    chunk_ids: int = CHUNK_IDS,
) -> None:
    """Tokenize each ``text``, append ``end_id`` and write to a new folder in ``doc_id`` order.

    A single range shuffle sorts the documents, and each partition becomes a shard. Only per-shard
    token totals are collected to the driver, to compute shard start offsets.

    Null or empty text is written as just ``end_id``, and long documents are never split across
    chunks. Every row is written: null ids sort first, and rows with the same id are ordered by
    text hash. Other columns are ignored, and empty input produces empty files.
    """
    if plane_bits not in (1, 8):
        raise ValueError("planes are 1 or 8 bits wide")
    spark = documents.sparkSession
    encoder = broadcast_encoder(spark, tokenizer_path)

    def encode_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in split_batches_by_bytes(batches, "text"):
            ids, lengths = encoder.value.encode(batch["text"], end_id)
            offsets = lengths_to_offsets(lengths)
            for start, stop in balanced_ranges(lengths, chunk_ids):
                chunk_tokens = ids[offsets[start] : offsets[stop]]
                yield batch["doc_id"][start:stop], lengths[start:stop], chunk_tokens

    def compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(COMPRESSION_LEVEL, write_checksum=True)
        shard_offset = 0
        for chunk_idx, (doc_ids, lengths, ids) in enumerate(encode_chunks(batches)):
            blocks = [
                [compressor.compress(plane) for plane in to_planes(block, plane_bits)]
                for block in np.split(ids, range(block_ids, len(ids), block_ids))
            ]
            yield pa.record_batch(
                {
                    "shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "chunk": pa.array([chunk_idx], pa.int32()),
                    "shard_offset": [shard_offset],
                    "n_tokens": [len(ids)],
                    "stored_bytes": [
                        sum(len(plane) for block in blocks for plane in block)
                    ],
                    "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                    "lengths": [lengths],
                    "block_ids": pa.array([block_ids], pa.int32()),
                    "plane_bits": pa.array([plane_bits], pa.int32()),
                    "blocks": pa.array([blocks], pa.list_(pa.list_(pa.binary()))),
                }
            )
            shard_offset += len(ids)

    sorted_df = (
        documents.select(cast_id("doc_id"), row_digest(), coalesce_to_empty("text"))
        .repartitionByRange("doc_id", "digest")
        .sortWithinPartitions("doc_id", "digest")
    )
    chunks_df = sorted_df.mapInArrow(compress, _CHUNK_SCHEMA)
    chunks_df.write.options(**_CHUNK_FILE_OPTIONS).parquet(f"{path}/chunks")
    _build_chunk_index(_read_chunks(spark, path)).write.parquet(f"{path}/index")


def _build_chunk_index(chunks_df: DataFrame) -> DataFrame:
    shard_totals = dict(chunks_df.groupBy("shard").sum("n_tokens").collect())
    shard_sizes = (
        shard_totals.get(shard, 0) for shard in range(max(shard_totals, default=0))
    )
    shard_starts = ", ".join(
        f"{start}L" for start in accumulate(shard_sizes, initial=0)
    )
    return chunks_df.selectExpr(
        "shard",
        "chunk",
        f"array({shard_starts})[shard] + shard_offset AS start",
        "n_tokens",
        "element_at(doc_ids, 1) AS first_doc_id",
        "element_at(doc_ids, -1) AS last_doc_id",
        "stored_bytes",
    )


def _read_chunks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_CHUNK_SCHEMA).parquet(f"{path}/chunks")


def read_chunk_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/index")


def read_token_files(
    spark: SparkSession, path: str, token_range: range | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32).

    If ``token_range`` is set, return only documents that overlap that range of the token stream.
    The index is used to prune all other chunks before decompression.
    """
    index_df = read_chunk_index(spark, path)
    chunks_df = _read_chunks(spark, path)
    predicate = "true"
    if token_range is not None:
        predicate = (
            f"start < {token_range.stop} AND start + n_tokens > {token_range.start}"
        )
        join_keys = ["shard", "chunk"]
        chunks_df = Lookup(
            index_df.filter(predicate).select(join_keys), join_keys
        ).matching(chunks_df)
    shard_starts_df = index_df.filter("chunk = 0").selectExpr(
        "shard", "start AS shard_start"
    )
    chunks_with_offsets_df = Lookup(shard_starts_df, ["shard"]).inner_join(chunks_df)
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return chunks_with_offsets_df.mapInArrow(_decompress, schema).filter(predicate)


def _decompress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor()
    for batch in batches:
        for row_idx in range(len(batch)):
            (chunk,) = batch.slice(row_idx, 1).to_pylist()
            block_size, n_tokens = chunk["block_ids"], chunk["n_tokens"]
            blocks = [
                from_planes(
                    [decompressor.decompress(plane) for plane in planes],
                    chunk["plane_bits"],
                    min(block_size, n_tokens - block_idx * block_size),
                )
                for block_idx, planes in enumerate(chunk["blocks"])
            ]
            offsets = lengths_to_offsets(chunk["lengths"])
            tokens_per_doc = np.split(np.concatenate(blocks), offsets[1:-1])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(chunk["doc_ids"], pa.int64()),
                    "start": chunk["shard_start"]
                    + chunk["shard_offset"]
                    + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.array(
                        [ids.tobytes() for ids in tokens_per_doc], pa.binary()
                    ),
                }
            )


def stored_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write documents to scratch token files and return each one's offset, length and checksum."""
    path = create_scratch_folder(spark)
    write_token_files(read_corpus_table(spark, folder, "documents"), path)
    tokens_df = read_token_files(spark, path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
