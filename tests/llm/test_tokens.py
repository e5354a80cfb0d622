"""Compare token counts and stored IDs with full-text encoding by the tokenizer libraries."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from sentencepiece import SentencePieceProcessor

from orrery.llm import token_files, tokenizer, word_cache
from orrery.llm.batches import balanced_ranges
from orrery.llm.token_counts import count_tokens
from orrery.llm.tokenizer import Encoder
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_df,
    in_order,
    library_ids,
    library_tokenizer,
    tokenizer_file,
)
from tests.support import values

_FRAGMENTS = [*"ab Z9é'.,_<|\n\t\x1c\x85\xa0\u2003\u3000\u0301▁漢🪐", "  ", "'s"]
_FRAGMENTS += ["<|endoftext|>", "<s>"]
_TEXTS = st.lists(
    st.lists(st.sampled_from(_FRAGMENTS), max_size=30).map("".join) | st.text()
)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_segmentation_and_word_cache_preserve_token_ids(monkeypatch, name):
    monkeypatch.setattr(tokenizer, "SEGMENT_CHARS", 2)
    monkeypatch.setattr(word_cache, "REMEMBERED_WORDS", 40)
    encoder = Encoder(tokenizer_file(name))
    sp_processor = name.endswith(".model") and SentencePieceProcessor(
        model_file=tokenizer_file(name)
    )

    def reference_encode(text: str) -> list[int]:
        if sp_processor:
            return sp_processor.encode(text)
        return library_tokenizer(name).encode(text, add_special_tokens=False).ids

    @settings(max_examples=150, deadline=None, database=None)
    @given(_TEXTS)
    def assert_matches_reference(texts):
        expected = [reference_encode(text) for text in texts]
        array = pa.array(texts, pa.string())
        ids, lengths = encoder.encode(array)
        assert ids.tolist() == sum(expected, [])
        assert (
            lengths.tolist()
            == encoder.count(array).tolist()
            == list(map(len, expected))
        )

    assert_matches_reference()


def test_long_text_without_spaces_matches_full_text_encoding():
    texts = ["漢字。\n" * 10_000, "ab" * 10_000]
    ids, lengths = Encoder(tokenizer_file()).encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, lengths[:1])] == [
        *map(library_ids, texts)
    ]


def test_batches_are_balanced_by_size_not_row_count():
    assert list(balanced_ranges([1] * 30 + [10] * 6, 40)) == [
        (0, 30),
        (30, 33),
        (33, 36),
    ]
    assert list(balanced_ranges([0, 0], 5)) == [(0, 2)]
    assert list(balanced_ranges([], 5)) == []


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, [(1, None)], []])
def test_token_counts_match_reference_tokenizer(spark, rows):
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(library_ids(text)),
            len(library_ids(text)) > 1,
        )
        for doc_id, text in rows
    ]
    assert values(count_tokens(make_df(spark, rows), limit=1)) == in_order(expected)


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("ids", [[0], [0, 1, 255], [2**32 - 1, 0, 70_000] * 7])
def test_plane_encoding_round_trips_token_ids(plane_bits, ids):
    planes = [
        plane.tobytes() for plane in token_files.to_planes(np.uint32(ids), plane_bits)
    ]
    assert token_files.from_planes(planes, plane_bits, len(ids)).tolist() == ids


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_token_files_round_trip_all_rows_in_order(spark, tmp_path, plane_bits):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    layout = {"plane_bits": plane_bits, "block_ids": 100, "chunk_ids": 300}
    token_files.write_token_files(
        make_df(session, EDGE_CASE_DOCUMENTS), tmp_path, **layout
    )
    stored_rows = sorted(
        token_files.read_token_files(spark, tmp_path).collect(), key=lambda r: r.start
    )
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ]
    expected = in_order(
        (doc_id, [*library_ids(text), 2]) for doc_id, text in EDGE_CASE_DOCUMENTS
    )
    assert in_order(actual) == expected
    assert [row.doc_id for row in stored_rows] == [doc_id for doc_id, _ in expected]
    end_offsets = np.cumsum([row.n_tokens for row in stored_rows]).tolist()
    assert [row.start for row in stored_rows] == [0, *end_offsets[:-1]]

    index = token_files.read_chunk_index(spark, tmp_path).orderBy("start").collect()
    assert len({row.shard for row in index}) > 1
    assert [row.start + row.n_tokens for row in index] == [
        *(r.start for r in index[1:]),
        end_offsets[-1],
    ]
    range_df = token_files.read_token_files(
        spark, tmp_path, range(end_offsets[6] - 1, end_offsets[6] + 1)
    )
    assert range_df.orderBy("start").collect() == stored_rows[6:8]


def test_empty_input_writes_empty_files_and_overwrite_fails(spark, tmp_path):
    token_files.write_token_files(make_df(spark, []), tmp_path)
    assert token_files.read_token_files(spark, tmp_path).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        token_files.write_token_files(make_df(spark, []), tmp_path)


def test_sample_document_digests_match_reference(spark, data_folder):
    sample_dir = data_folder / "sf0.001"
    expected = []
    start = 0
    for doc_id, text in values(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    ):
        ids = np.array([*library_ids(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert values(token_files.stored_token_digests(spark, sample_dir)) == expected
