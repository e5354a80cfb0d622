"""The same bytes as the tokens of a byte-level BPE and as the pieces of a sentencepiece model."""

from __future__ import annotations

import json
import os
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from orrery.llm.batches import texts_from_utf8_bytes, lengths_to_offsets, utf8_bytes
from orrery.llm.tokenizer import LARGEST_FILE_BYTES
from orrery.llm.word_cache import (
    SPELLING,
    encode_in_batches,
    flatten,
    encodes_words_independently,
    find_word_boundaries,
)

REMEMBERED_BYTES = 48 << 20

_PROBE = " A probe,  it's cut at é 7 gaps;\r\nand 漢 字 too. "


class TokenBatch(NamedTuple):
    """The ``ids`` of consecutive texts, the byte at which each ``ends``, and the texts' offsets."""

    ids: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def _to_list_array(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.LargeListArray.from_arrays(lengths_to_offsets(lengths), ids)


def _concat_binary_ranges(parts: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Join consecutive binary values, from each bound to the next. Nothing is copied."""
    _, offsets, data = parts.buffers()
    offsets = pa.py_buffer(np.frombuffer(offsets, np.int64)[parts.offset + bounds])
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, offsets, data]
    )


class TokenizerPair:
    """Encodes a space and a text on both sides, with special tokens taken for plain text.

    The ids are those that the libraries give the whole text. But where neither can merge across
    the end of a word, they are asked only once for each distinct word.
    """

    def __init__(self, byte_level: str, pieces: str):
        if (
            max(Path(path).stat().st_size for path in (byte_level, pieces))
            > LARGEST_FILE_BYTES
        ):
            raise ValueError("that is too large for a tokenizer file")
        self._files = Path(byte_level).read_bytes(), Path(pieces).read_bytes()
        self._known: pa.RecordBatch | None = None

    def encode(self, texts: pa.Array) -> list[TokenBatch]:
        """Both sides' tokens. A text has none if it is empty or a side spells other bytes."""
        spaced = pc.binary_replace_slice(texts.cast(pa.large_string()), 0, 0, " ")
        sides = self._by_words(spaced) if self._can_cut else self._whole(spaced)
        is_sound = pc.binary_length(texts).to_numpy() > 0
        for lists, spellings in zip(sides, self.spellings):
            spelled = _concat_binary_ranges(
                spellings.take(lists.values), lists.offsets.to_numpy()
            )
            is_sound &= np.asarray(pc.equal(spelled, spaced.cast(pa.large_binary())))
        tokens = []
        for lists, spellings in zip(sides, self.spellings):
            ids = lists.filter(is_sound).flatten().to_numpy()
            ends = np.cumsum(pc.binary_length(spellings).to_numpy()[ids])
            tokens.append(
                TokenBatch(
                    ids, ends, lengths_to_offsets(np.diff(lists.offsets) * is_sound)
                )
            )
        return tokens

    @cached_property
    def spellings(self) -> list[pa.Array]:
        """For each side, the bytes that every id stands for."""
        byte_of = {int(letter): byte for byte, letter in enumerate(SPELLING)}
        entries = map(
            self._byte_level.id_to_token, range(self._byte_level.get_vocab_size())
        )

        def spelled(number: int) -> bytes:
            piece = self._pieces.id_to_piece(number)
            if self._pieces.is_byte(number):
                return bytes.fromhex(piece[3:5])
            return piece.replace("▁", " ").encode()

        sides = (
            [
                entry.translate(byte_of).encode("latin-1", "replace")
                for entry in entries
            ],
            [spelled(number) for number in range(self._pieces.get_piece_size())],
        )
        return [pa.array(side, pa.large_binary()) for side in sides]

    @cached_property
    def _byte_level(self) -> Tokenizer:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._files[0])
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _pieces(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._files[1])

    @cached_property
    def _in_one_piece(self) -> np.ndarray:
        """Whether any piece holds one byte right before another."""
        table = np.zeros((256, 256), bool)
        for piece in self.spellings[1].to_pylist():
            table[list(piece[:-1]), list(piece[1:])] = True
        return table

    @cached_property
    def _can_cut(self) -> bool:
        probe = pa.array([_PROBE], pa.large_string())
        return (
            encodes_words_independently(json.loads(self._files[0]))
            and not self._in_one_piece[ord("\n")].any()
            and self._by_words(probe) == self._whole(probe)
        )

    def _whole(self, spaced: pa.Array) -> list[pa.Array]:
        texts = spaced.to_pylist()
        pieces = self._pieces.encode([text[1:] for text in texts], num_threads=1)
        sides = encode_in_batches(self._byte_level, texts), pieces
        return [_to_list_array(*flatten(side)) for side in sides]

    def _by_words(self, spaced: pa.Array) -> list[pa.Array]:
        data, offsets = utf8_bytes(spaced)
        cuts = find_word_boundaries(data, offsets)
        is_safe = np.append(
            ~self._in_one_piece[data[cuts[:-1] - 1], data[cuts[:-1]]], True
        )
        is_safe[np.searchsorted(cuts, offsets)] = True
        cuts = cuts[is_safe]
        words = texts_from_utf8_bytes(data, cuts).dictionary_encode()
        rows = self._rows_of(words.dictionary)[words.indices.to_numpy()]
        bounds = np.searchsorted(cuts, offsets)
        sides = (self._known[side].take(rows) for side in "ab")
        return [
            pa.LargeListArray.from_arrays(s.offsets.take(bounds), s.values)
            for s in sides
        ]

    def _rows_of(self, words: pa.Array) -> np.ndarray:
        """Where distinct words are among the known. If that is full, its rarer half goes first."""
        if self._known is None:
            self._known = self._encoded(words[:0])
        while self._known.nbytes > REMEMBERED_BYTES and len(self._known):
            self._known = self._known[: len(self._known) // 2]
        found = pc.index_in(self._known["word"], words)
        rows = np.full(len(words), -1)
        rows[found.drop_null().to_numpy()] = pc.indices_nonzero(found.is_valid())
        new = np.flatnonzero(rows < 0)
        rows[new] = len(self._known) + np.arange(len(new))
        self._known = pa.concat_batches([self._known, self._encoded(words.take(new))])
        return rows

    def _encoded(self, words: pa.Array) -> pa.RecordBatch:
        texts = words.to_pylist()
        # The model puts a space before every text. A line break takes it, and joins nothing.
        skipped = len(self._pieces.encode("\n"))
        pieces = self._pieces.encode([f"\n{text}" for text in texts], num_threads=1)
        sides = encode_in_batches(self._byte_level, texts), (
            ids[skipped:] for ids in pieces
        )
        return pa.record_batch(
            [words, *(_to_list_array(*flatten(s)) for s in sides)], ["word", *"ab"]
        )
