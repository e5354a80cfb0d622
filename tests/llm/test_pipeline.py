import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_DOCUMENTS, make_df, library_ids, prose
from tests.llm.test_packing import assert_packed
from tests.support import values

_BENCHMARK_ITEM = prose(50, 20)
_CLEAN_DOCUMENTS = [(n, prose(n, 2000)) for n in range(10, 14)]
# Synthetic spam, an exact duplicate, a near-duplicate and a benchmark-contaminated document.
_DIRTY_DOCUMENTS = [
    (1, "buy now " * 60),
    (20, prose(10, 2000)),
    (21, prose(11, 2000) + " end"),
    (22, f"{prose(22)} {_BENCHMARK_ITEM}"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    make_df(spark, _CLEAN_DOCUMENTS + _DIRTY_DOCUMENTS).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    benchmark_df = make_df(spark, [(0, _BENCHMARK_ITEM)], "item_id bigint, text string")
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_packs_only_clean_documents(spark, folder, tmp_path):
    assert_packed(
        corpus_pipeline.run(spark, folder, f"{tmp_path}/ids").collect(),
        _CLEAN_DOCUMENTS,
    )
    stored_rows = pq.read_table(f"{tmp_path}/ids").to_pylist()
    ids = (np.frombuffer(row["ids"], "<u4")[: row["n_tokens"]] for row in stored_rows)
    expected = (
        token for _, text in _CLEAN_DOCUMENTS for token in (*library_ids(text), 1)
    )
    assert sorted(np.concatenate([*ids])) == sorted(expected)


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "none"])
def test_pipeline_handles_edge_cases_and_empty_input(spark, tmp_path, rows):
    make_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_df = make_df(spark, [(None, None)], "item_id bigint, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    valid_rows = {row for row in rows if len(row[1] or "") > 500}
    assert_packed(corpus_pipeline.run(spark, tmp_path).collect(), valid_rows)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, folder, name, stage):
    empty_df = make_df(spark, [])
    result_df = stage(spark, empty_df, folder)
    assert result_df.collect() == [] and (
        name == "packing" or result_df.columns == empty_df.columns
    )


def test_quality_stage_preserves_valid_edge_case_rows(spark, folder):
    valid_rows = [row for row in EDGE_CASE_DOCUMENTS if len(row[1] or "") > 500]
    filtered_df = corpus_pipeline.keep_good_documents(
        spark, make_df(spark, EDGE_CASE_DOCUMENTS), folder
    )
    assert values(filtered_df) == values(make_df(spark, valid_rows))
