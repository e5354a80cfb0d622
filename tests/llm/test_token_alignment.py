import random
import re
from collections import Counter
from hashlib import sha256
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from orrery.llm import pair_runs, token_alignment, tokenizer_pair
from orrery.llm.token_alignment import align_tokenizers
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_df,
    in_order,
    prose,
    tokenizer_file,
)
from tests.support import values

_TOKENIZER_FILES = tokenizer_file(), tokenizer_file("piece_bpe_32k.model")
_FRAGMENTS = [
    *"  \n\r\t.,;'-(é7漢🪐\u00a0\u2003",
    "the",
    "s",
    "ing",
    "<s>",
    "<0x41>",
    "<|endoftext|>",
]


def generate_random_text(seed: int) -> str:
    rng = random.Random(seed)
    return "".join(rng.choices(_FRAGMENTS, k=rng.randint(1, 30)))


_ROWS = [
    *EDGE_CASE_DOCUMENTS,
    (8, "a ▁ b"),
    *((n, f"{generate_random_text(n)} {prose(n, 9)}") for n in range(90)),
]


@pytest.fixture(scope="module")
def tokens_of():
    """Return a function that encodes text into IDs and byte ranges with both reference libraries."""
    byte_bpe = Tokenizer.from_file(_TOKENIZER_FILES[0])
    piece_bpe = SentencePieceProcessor(model_file=_TOKENIZER_FILES[1])
    byte_bpe.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    non_printable = (byte for byte in range(256) if byte not in printable)
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + n): b for n, b in enumerate(non_printable)
    }

    def piece_to_bytes(piece: str) -> bytes:
        if re.fullmatch("<0x..>", piece):
            return bytes([int(piece[3:5], 16)])
        return piece.replace("▁", " ").encode()

    def tokenize(text: str | None) -> list[list[tuple]]:
        ids_a = byte_bpe.encode(f" {text}", add_special_tokens=False).ids
        ids_b = piece_bpe.encode(text or "")
        token_bytes = (
            [bytes(map(char_to_byte.get, byte_bpe.id_to_token(n))) for n in ids_a],
            [piece_to_bytes(piece_bpe.id_to_piece(n)) for n in ids_b],
        )
        if not text or any(
            b"".join(side) != f" {text}".encode() for side in token_bytes
        ):
            return [[], []]
        ranges = (
            pairwise(accumulate(map(len, side), initial=0)) for side in token_bytes
        )
        return [
            [(n, *span) for n, span in zip(*side)]
            for side in zip((ids_a, ids_b), ranges)
        ]

    return tokenize


@pytest.fixture(scope="module")
def expected(tokens_of) -> tuple[list, list]:
    """Compute the expected per-document and per-pair rows with a byte-level reference alignment."""
    aligned = []
    counts = Counter()
    max_counts = Counter()
    for doc_id, text in _ROWS:
        a, b = tokens_of(text)
        tokens_by_byte = (
            [token for token in side for _ in range(*token[1:])] for side in (a, b)
        )
        links, groups, group = dict.fromkeys(zip(*tokens_by_byte)), [], ({}, {})
        for token_a, token_b in links:
            group[0][token_a] = group[1][token_b] = None
            if token_a[2] == token_b[2]:
                groups.append(
                    "|".join(
                        ",".join(str(token[0]) for token in side) for side in group
                    )
                )
                group = {}, {}
        pairs = [(token_a[0], token_b[0]) for token_a, token_b in links]
        digest = sha256(";".join(groups).encode()).hexdigest() if groups else ""
        aligned.append(
            ((doc_id, len(a), len(b), len(groups), len(pairs)), pairs, digest)
        )
        counts.update(set(pairs))
    for (a, _), count in counts.items():
        max_counts[a] = max(max_counts[a], count)
    document_rows = (
        (
            *sizes,
            sum(counts[p] == max_counts[p[0]] for p in pairs),
            sum(map(counts.get, pairs)),
            digest,
        )
        for sizes, pairs, digest in aligned
    )
    return in_order(document_rows), sorted(
        (a, b, n, n == max_counts[a]) for (a, b), n in counts.items()
    )


def test_alignment_matches_byte_level_reference(spark, expected):
    alignment = align_tokenizers(make_df(spark, _ROWS))
    assert (
        values(alignment.per_document()),
        values(alignment.pair_counts()),
    ) == expected


def test_multiple_spills_and_merge_passes_preserve_results(
    spark, expected, monkeypatch
):
    overrides = {
        "BATCH_BYTES": 300,
        "SPILL_LINKS": 200,
        "FAN_IN": 3,
        "RUNS_PER_LANE": 4,
    }
    for name, value in overrides.items():
        monkeypatch.setattr(token_alignment, name, value)
    monkeypatch.setattr(pair_runs, "PAIRS_PER_PAGE", 7)
    alignment = align_tokenizers(make_df(spark, _ROWS), radix_bits=1)
    assert alignment.spills > 9 and values(alignment.per_document()) == expected[0]


def test_cached_word_encoding_matches_full_text_encoding(tokens_of, monkeypatch):
    monkeypatch.setattr(tokenizer_pair, "REMEMBERED_BYTES", 20_000)
    pair = tokenizer_pair.TokenizerPair(*_TOKENIZER_FILES)
    for batch in range(20):
        texts = [generate_random_text(100 * batch + n) for n in range(100)]
        for encoded, reference in zip(
            pair.encode(pa.array(texts)), zip(*map(tokens_of, texts))
        ):
            ids = [
                part.tolist() for part in np.split(encoded.ids, encoded.offsets[1:-1])
            ]
            assert ids == [[token[0] for token in tokens] for tokens in reference]


def test_pair_document_count_can_exceed_spill_capacity(spark):
    documents_df = spark.range(0, 70_000, 1, 1).selectExpr(
        "id AS doc_id", "'the the' AS text"
    )
    stats_df = (
        align_tokenizers(documents_df)
        .per_document()
        .groupBy("n_best", "count_sum")
        .count()
    )
    assert values(stats_df) == [(2, 140_000, 70_000)]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_corpus_without_tokens(spark, rows):
    result_df = align_tokenizers(make_df(spark, rows)).per_document()
    assert values(result_df) == [(doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id, _ in rows]
