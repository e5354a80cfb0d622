import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from orrery.llm import packing
from orrery.llm.packing import SequenceLimits, Piece, pack_examples, place_pieces
from tests.llm.support import EDGE_CASE_DOCUMENTS, make_df, library_ids, prose
from tests.support import values


@pytest.mark.parametrize("max_gap", [None, 0, 5])
@pytest.mark.parametrize(
    "limits",
    [SequenceLimits(100, 4, 60), SequenceLimits(64, 64, 64), SequenceLimits(1, 1, 1)],
)
def test_packs_every_token_exactly_once_within_limits(limits, max_gap):
    rng = random.Random(1)
    lengths = [rng.randint(1, 150) for _ in range(200)]
    examples = [
        Piece(n, 0, length, rng.randint(1, length)) for n, length in enumerate(lengths)
    ]
    placed = defaultdict(list)
    for sequence in place_pieces(examples, limits, max_gap):
        assert (
            sequence
            and (np.sum([piece.demand for piece in sequence], axis=0) <= limits).all()
        )
        for piece in sequence:
            end = piece.start + piece.length
            loss_start = end - piece.loss_tokens
            placed[piece.example] += [
                (i, i >= loss_start) for i in range(piece.start, end)
            ]
    for example_id, _, length, loss_tokens in examples:
        assert sorted(placed[example_id]) == [
            (i, i >= length - loss_tokens) for i in range(length)
        ]


def test_placement_matches_reference_dot_product_packer():
    rng = random.Random(2)
    limits = SequenceLimits(128, 4, 64)
    pending = [
        Piece(n, 0, n + 20, rng.randint(1, 20)) for n in rng.sample(range(100), 100)
    ]
    actual = list(place_pieces(pending, limits))
    expected = []
    weights = [sum(piece.demand[i] for piece in pending) / limits[i] for i in range(3)]

    def score_piece(piece: Piece) -> float:
        return sum(
            weights[i] * piece.demand[i] * capacity[i] / limits[i] ** 2
            for i in range(3)
        )

    while pending:
        capacity, sequence = np.array(limits), []
        while candidates := [
            piece for piece in pending if (piece.demand <= capacity).all()
        ]:
            sequence.append(max(candidates, key=score_piece))
            pending.remove(sequence[-1])
            capacity -= sequence[-1].demand
        expected.append(sequence)
    assert actual == expected


def test_pairs_long_prompts_with_long_responses():
    examples = [
        Piece(example_id, 0, 50, 45 if example_id < 20 else 5)
        for example_id in range(40)
    ]
    sequences = list(
        place_pieces(examples, SequenceLimits(tokens=100, segments=8, loss_tokens=50))
    )
    assert [sorted(piece.loss_tokens for piece in pair) for pair in sequences] == [
        [5, 45]
    ] * 20


def test_examples_within_limits_are_split_only_to_fill_gaps():
    examples = [Piece(example_id, 0, 60, 60) for example_id in range(10)]
    assert len(list(place_pieces(examples, SequenceLimits(100, 8, 100)))) == 10
    assert (
        len(list(place_pieces(examples, SequenceLimits(100, 8, 100), max_gap=0))) == 6
    )


def test_instruction_examples_round_trip_regardless_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(packing, "POOL_BYTES", 1500)
    monkeypatch.setattr(packing, "LOT_EXAMPLES", 15)
    rows = [(n, prose(n, n % 9) or None, prose(-n, n % 13)) for n in range(60)]
    examples = make_df(spark, rows, "doc_id bigint, ask string, text string")
    limits = SequenceLimits(96, 3, 64)
    packed = pack_examples(examples, limits, prompt="ask").collect()
    assert sorted(packed) == sorted(
        pack_examples(examples.repartition(3), limits, "ask").collect()
    )
    assert len({row.sequence_id for row in packed}) == len(packed)
    actual = {}
    for row in packed:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids[row.n_tokens :] == [0] * (96 - row.n_tokens) * (
            row.n_tokens.bit_count() > 1
        )
        for piece in row.pieces:
            piece_ids = ids[piece.offset : piece.offset + piece.length]
            actual[piece.doc_id] = (
                piece_ids[: -piece.loss_tokens],
                piece_ids[-piece.loss_tokens :],
            )
    assert actual == {
        n: (library_ids(prompt), [*library_ids(text), 1]) for n, prompt, text in rows
    }


def assert_packed(pieces: list, rows: list[tuple]) -> None:
    """Assert every token is packed once, without gaps, in sequences of at most 2,048 tokens."""
    sequence_lengths = defaultdict(int)
    unmatched = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == sequence_lengths[piece.sequence_id] <= 2048 - piece.length
        )
        sequence_lengths[piece.sequence_id] += piece.length
        unmatched[piece.doc_id, piece.doc_tokens, piece.start].append(piece)
    for doc_id, text in rows:
        ids, start = np.array([*library_ids(text), 1], "<u4"), 0
        while start < len(ids):
            candidates = unmatched[doc_id, len(ids), start]
            piece = next(
                p
                for p in candidates
                if p.ids_crc32 == zlib.crc32(ids[start:][: p.length])
            )
            candidates.remove(piece)
            start += piece.length
    assert not any(unmatched.values())


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []])
def test_packs_all_edge_case_rows(spark, rows):
    assert_packed(packing.pack_documents(make_df(spark, rows)).collect(), rows)


def test_packs_short_documents_with_little_padding(spark):
    documents = spark.range(15_000).selectExpr(
        "id AS doc_id", "repeat(' a', id % 6) AS text"
    )
    pieces = packing.pack_documents(documents)
    num_tokens, num_sequences = pieces.selectExpr(
        "sum(length)", "count(DISTINCT sequence_id)"
    ).first()
    assert num_tokens == 52_500 > 0.95 * 2048 * num_sequences


def test_packs_sample_documents_with_little_padding(spark, data_folder):
    folder = data_folder / "sf0.001"
    pieces = packing.packed_document_pieces(spark, folder).collect()
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    assert_packed(pieces, values(documents, "doc_id", "text"))
    num_sequences = len({piece.sequence_id for piece in pieces})
    assert sum(piece.length for piece in pieces) > 0.995 * 2048 * (num_sequences - 1)
