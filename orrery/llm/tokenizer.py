"""Tokenize text with a ``tokenizers`` or ``sentencepiece`` model, with bounded memory per text."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from orrery.llm.batches import balanced_ranges, lengths_to_offsets, utf8_bytes
from orrery.llm.joins import broadcast_object
from orrery.llm.word_cache import (
    EncodedBatch,
    WordCache,
    encode_in_batches,
    flatten,
    encodes_words_independently,
)

DEFAULT_FILE = "byte_bpe_50k.json"
LARGEST_FILE_BYTES = 64 << 20

SEGMENT_CHARS = 1 << 14
# Encoding uses roughly 20x the memory of the input text.
BATCH_BYTES = 1 << 20

_WORD_GAP = re.compile(r"(?<=[^\W_]) (?=[^\W_])")
_PROBE = "A probe of 12 words, it's cut at é 7 gaps\nand 漢 字 too"


class Encoder:
    """Encode texts to the same token ids as the underlying library, without special tokens.

    Two optimizations are applied, neither of which changes the ids. Long texts are split into
    segments at word boundaries. For a byte-level BPE, which never merges across word boundaries,
    ids are cached per word.
    """

    def __init__(self, path: str):
        if Path(path).stat().st_size > LARGEST_FILE_BYTES:
            raise ValueError(f"{path} is too large for a tokenizer file")
        self._is_json = str(path).endswith(".json")
        self._file = Path(path).read_bytes()

    def encode(self, texts: pa.Array, eos_id: int | None = None) -> EncodedBatch:
        """Encode non-null texts, appending ``eos_id`` to each one if it is given."""
        segments, segment_offsets = self._segments(texts)
        encoded_batches = [
            self._encode_batch(batch) for batch in _batch_texts(segments)
        ]
        ids, lengths = map(np.concatenate, zip(flatten([]), *encoded_batches))
        lengths = _segment_sums(lengths, segment_offsets)
        if eos_id is None:
            return ids, lengths
        return np.insert(ids, np.cumsum(lengths), eos_id), lengths + 1

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each text, holding only one batch of ids in memory at a time."""
        segments, segment_offsets = self._segments(texts)
        lengths = [self._encode_batch(batch)[1] for batch in _batch_texts(segments)]
        return _segment_sums(
            np.concatenate([np.empty(0, np.int64), *lengths]), segment_offsets
        )

    def _segments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into a flat array of segments and return it with each text's offsets."""
        segments_per_text = [
            list(_split_text(text, SEGMENT_CHARS, self._gap_width))
            for text in texts.to_pylist()
        ]
        segments = pa.array(chain.from_iterable(segments_per_text), pa.large_string())
        return segments, lengths_to_offsets(
            [len(text_segments) for text_segments in segments_per_text]
        )

    def _encode_batch(self, texts: pa.Array) -> EncodedBatch:
        if self._word_cache is None:
            return self._call_library(texts.to_pylist())
        return self._word_cache.encode(texts)

    def _call_library(self, texts: list[str]) -> EncodedBatch:
        if self._is_json:
            return flatten(encode_in_batches(self._library, texts))
        return flatten(self._library.encode(texts, num_threads=1))

    @cached_property
    def _library(self) -> Tokenizer | SentencePieceProcessor:
        if not self._is_json:
            return SentencePieceProcessor(model_proto=self._file)
        # Disable parallelism because each Spark task has a single core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _word_cache(self) -> WordCache | None:
        is_cacheable = self._is_json and encodes_words_independently(
            json.loads(self._file)
        )
        return WordCache(self._library) if is_cacheable else None

    @cached_property
    def _gap_width(self) -> int | None:
        """Number of spaces to drop between segments, or None if splitting would change the ids.

        If the tokenizer adds a prefix space to every text, the original space must be dropped.
        """
        expected_ids, _ = self._call_library([_PROBE])
        for width in (0, 1):
            if np.array_equal(
                expected_ids, self._call_library(list(_split_text(_PROBE, 1, width)))[0]
            ):
                return width
        return None


def broadcast_encoder(
    spark: SparkSession, path: str | None = None
) -> Broadcast[Encoder]:
    """Broadcast an encoder for a tokenizer file so that workers can reuse it across tasks.

    ``path`` defaults to the byte-level BPE file in the ``TOKENIZER_DIR`` directory.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    return broadcast_object(spark, Encoder(path))


def _split_text(text: str, min_chars: int, gap_width: int | None) -> Iterator[str]:
    """Split text at the first single space between words after every ``min_chars`` characters."""
    start = 0
    while gap_width is not None and (gap := _WORD_GAP.search(text, start + min_chars)):
        yield text[start : gap.start()]
        start = gap.start() + gap_width
    yield text[start:]


def _batch_texts(texts: pa.Array) -> Iterator[pa.Array]:
    for start, stop in balanced_ranges(np.diff(utf8_bytes(texts)[1]), BATCH_BYTES):
        yield texts[start:stop]


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[offsets])
