"""Byte-level BPE encoding with a word cache, so each distinct word is tokenized only once."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from orrery.llm.batches import (
    balanced_ranges,
    texts_from_utf8_bytes,
    lengths_to_offsets,
    utf8_bytes,
)

REMEMBERED_WORDS = 600_000
REMEMBERED_IDS = 4_000_000
# The tokenizers library uses a few hundred bytes of memory per token in a call.
CHARS_PER_CALL = 1 << 16

# The concatenated token IDs of all texts, and the token count of each text.
EncodedBatch = tuple[np.ndarray, np.ndarray]

_BYTES = np.arange(256)
_IS_SPACE = np.isin(_BYTES, list(b" \t\n\v\f\r"))
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in _BYTES])
_IS_PUNCTUATION = (_BYTES > 0x20) & (_BYTES < 0x7F) & ~_IS_ALPHANUMERIC
# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_IN_WIDE_SPACE = np.isin(_BYTES, [0x80, 0x81, 0x9A, 0xA0, 0xC2])
# Punctuation used in special tokens. Text is never split before these characters.
_BRACKETS = "<>|[]_/"
_ENDS_WORD = _IS_PUNCTUATION & ~np.isin(_BYTES, list(_BRACKETS.encode()))
# A byte-level vocabulary maps printable Latin-1 bytes to themselves and the rest to U+0100 onward.
_IS_PRINTABLE = np.array([chr(byte).isprintable() and byte != 0x20 for byte in _BYTES])
SPELLING = np.where(_IS_PRINTABLE, _BYTES, 0xFF + np.cumsum(~_IS_PRINTABLE)).astype(
    "<u2"
)
# The pre-tokenizer never splits a matching word, so it can be passed directly to the model.
_LATIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"


def flatten(id_lists: Iterable[list[int]]) -> EncodedBatch:
    id_lists = list(id_lists)
    lengths = np.fromiter(map(len, id_lists), np.int64, len(id_lists))
    return np.fromiter(chain.from_iterable(id_lists), np.uint32), lengths


def encode_in_batches(tokenizer: Tokenizer, texts: list[str]) -> Iterator[list[int]]:
    for start, stop in balanced_ranges([len(text) for text in texts], CHARS_PER_CALL):
        for encoding in tokenizer.encode_batch_fast(
            texts[start:stop], add_special_tokens=False
        ):
            yield encoding.ids


def encodes_words_independently(config: dict) -> bool:
    """Return whether a tokenizer's JSON config gives each word the same IDs in any context."""

    def may_span_words(token: dict) -> bool:
        boundaries = find_word_boundaries(
            *utf8_bytes(pa.array([f"  {token['content']}"]))
        )
        uses_context = token["rstrip"] or token["single_word"]
        return (
            uses_context
            or len(boundaries) > 2
            or not re.match(r"[<\[]", token["content"])
        )

    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not config["model"].get("dropout")
        and not any(map(may_span_words, config.get("added_tokens", [])))
    )


def find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets plus byte positions where the pre-tokenizer is guaranteed to split.

    Splits occur before whitespace that follows non-whitespace, and before punctuation that follows
    a letter or digit.
    """
    positions = np.flatnonzero((_IS_SPACE | _ENDS_WORD).take(data[2:])) + 2
    previous = data[positions - 1]
    after_space = _IS_SPACE[previous] | (
        (previous >= 0x80) & _IN_WIDE_SPACE[data[positions - 2]]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = np.where(
        _IS_SPACE[data[positions]], ~after_space, _IS_ALPHANUMERIC[previous]
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class WordCache:
    """Cache of token IDs by word. When full, it evicts the newer half, whose words are rarer."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._slots: dict[str, int] = {}
        self._ids = np.empty(0, np.uint32)
        self._offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> EncodedBatch:
        data, offsets = utf8_bytes(texts)
        boundaries = find_word_boundaries(data, offsets)
        words = texts_from_utf8_bytes(data, boundaries).dictionary_encode()
        slots = self._slots_of(words.dictionary)[words.indices.to_numpy()]
        ids_per_word = pa.LargeListArray.from_arrays(self._offsets, self._ids).take(
            slots
        )
        token_offsets = ids_per_word.offsets.to_numpy()[
            np.searchsorted(boundaries, offsets)
        ]
        return ids_per_word.values.to_numpy(), np.diff(token_offsets)

    def _slots_of(self, distinct: pa.Array) -> np.ndarray:
        self._make_room()
        words = distinct.to_numpy(zero_copy_only=False)
        slots = np.fromiter(
            map(self._slots.get, words, repeat(-1)), np.int64, len(words)
        )
        misses = np.flatnonzero(slots < 0)
        is_latin = np.asarray(
            pc.match_substring_regex(distinct.take(misses), _LATIN_WORD), bool
        )
        latin_misses = misses[is_latin]
        other_misses = misses[~is_latin]
        encoded = encode_in_batches(self._tokenizer, list(words[other_misses]))
        ids, lengths = flatten(chain(self._merge(distinct.take(latin_misses)), encoded))
        misses = np.concatenate([latin_misses, other_misses])
        slots[misses] = len(self._slots) + np.arange(len(misses))
        self._slots.update(zip(words[misses], slots[misses].tolist()))
        self._offsets = np.concatenate(
            [self._offsets[:-1], len(self._ids) + lengths_to_offsets(lengths)]
        )
        self._ids = np.concatenate([self._ids, ids])
        return slots

    def _merge(self, words: pa.Array) -> Iterator[list[int]]:
        data, offsets = utf8_bytes(words)
        byte_level_text = SPELLING[data].tobytes().decode("utf-16-le")
        offsets = offsets.tolist()
        tokenize = self._tokenizer.model.tokenize
        for start, stop in zip(offsets, offsets[1:]):
            yield [token.id for token in tokenize(byte_level_text[start:stop])]

    def _make_room(self) -> None:
        if len(self._slots) > REMEMBERED_WORDS or len(self._ids) > REMEMBERED_IDS:
            words_within_budget = (
                np.searchsorted(self._offsets, REMEMBERED_IDS // 2, "right") - 1
            )
            num_retained = min(REMEMBERED_WORDS // 2, words_within_budget)
            self._slots = dict(islice(self._slots.items(), num_retained))
            self._offsets = self._offsets[: num_retained + 1]
            self._ids = self._ids[: self._offsets[-1]]
