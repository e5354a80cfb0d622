import math
import random
import re
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from orrery.llm import lm_scoring
from orrery.llm.lm_scoring import (
    collect_top_tokens,
    score_documents,
    split_tokens,
    train_language_model,
)
from orrery.llm.window_network import NetworkShape, WindowNetwork
from tests.llm.support import EDGE_CASE_DOCUMENTS, make_df, in_order
from tests.support import values


def generate_sentences(seed: int, count: int = 60) -> str:
    """Generate synthetic sentences whose middle word is determined by the next word."""
    rng = random.Random(seed)
    return " ".join(f"the m{n} e{n} ." for n in rng.choices(range(20), k=count))


@pytest.fixture
def network() -> WindowNetwork:
    network = WindowNetwork(np.arange(30, 0, -1) ** 3, NetworkShape(2, 3, 5, 12))
    network.parameters = np.random.default_rng(1).normal(
        0, 0.5, len(network.parameters)
    )
    return network


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, generate_sentences(n)) for n in range(200)] + [
        (None, None),
        (7, ""),
        (8, "rare"),
    ]
    return train_language_model(
        make_df(spark, rows), vocabulary_size=42, step_tokens=128
    )


def test_token_probabilities_sum_to_one(network):
    log_probs = network.log_probabilities(
        np.tile([3, 30, 7, 0], (30, 1)), np.arange(30)[::-1]
    )
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(network):
    ids = np.random.default_rng(2).integers(0, 30, 50)
    ((contexts, targets),) = network.windows(ids, np.array([20, 0, 30]), 100)
    gradient = np.empty_like(network.parameters)
    initial_params = network.parameters
    loss = -network.log_probabilities(contexts, targets, gradient).sum()
    for step, derivative in zip(1e-6 * np.eye(len(initial_params)), gradient):
        network.parameters = initial_params + step
        perturbed_loss = -network.log_probabilities(contexts, targets).sum()
        assert (perturbed_loss - loss) / 1e-6 == pytest.approx(derivative, abs=1e-3)


def test_context_window_excludes_target_and_stops_at_document_boundary(network):
    batches = list(network.windows(np.array([1, 2, 3, 4]), np.array([3, 1]), 3))
    contexts = np.concatenate([batch[0] for batch in batches]).tolist()
    assert contexts == [[30, 30, 2, 3], [30, 1, 3, 30], [1, 2, 30, 30], [30] * 4]


def test_splits_text_into_words_and_punctuation_runs():
    tokens, lengths = split_tokens(pa.array(["Été!! a", "", "b\n\t2x,"]))
    assert (tokens.to_pylist(), list(lengths)) == (
        ["Été", "!!", "a", "b", "2x", ","],
        [3, 0, 3],
    )


@pytest.mark.parametrize("size", [1, 6, 150, 1000])
def test_top_tokens_match_full_sort(spark, size):
    rows = [(f"t{rank}", 200 // rank + 1) for rank in range(1, 400)] + [
        ("the", 1 << 40)
    ]
    actual = collect_top_tokens(
        spark.createDataFrame(rows, "token string, n bigint"), size
    )
    assert (
        list(map(tuple, actual))
        == sorted(rows, key=lambda row: (-row[1], row[0]))[:size]
    )


def test_predicts_held_out_text_from_bidirectional_context(spark, model):
    fluent = generate_sentences(999)
    shuffled = " ".join(random.Random(1).sample(fluent.split(), 240))
    scored = score_documents(
        make_df(spark, [(1, fluent), (2, shuffled), (3, "x y z")]), model
    )
    perplexities = [row[1] for row in values(scored, "doc_id", "pseudo_perplexity")]
    # With left context only, one token in four has 20 equally likely values.
    assert perplexities[0] < 1.5 < 20**0.25 and 20 < perplexities[1] < perplexities[2]


def test_document_score_sums_only_its_own_token_log_probabilities(spark, model):
    token_ids = {token: n for n, token in enumerate(model.vocabulary.to_pylist(), 1)}

    def get_context_id(token: str) -> int:
        return (
            token_ids.get(token)
            or 44 + lm_scoring.token_hashes(pa.array([token]))[0] % 8192
        )

    embeddings, w_hidden, w_class, w_output = model.network._layers(
        model.network.parameters
    )

    @cache
    def log_probability(window: tuple, target: int) -> float:
        hidden = np.maximum(
            embeddings[list(window)].ravel().astype(float) @ w_hidden, 0
        )
        hidden[-1] = 1
        for class_id, (low, high) in enumerate(model.network._classes):
            if low <= target < high:
                class_exp = np.exp(w_class @ hidden)
                token_exp = np.exp(w_output[low:high] @ hidden)
                prob = (
                    class_exp[class_id]
                    * token_exp[target - low]
                    / (class_exp.sum() * token_exp.sum())
                )
        return math.log(prob)

    def compute_score(text: str | None) -> tuple[int, float]:
        tokens = re.findall(
            "[0-9A-Za-z\x80-\U0010ffff]+|[!-/:-@[-`{-\x7f]+", text or ""
        )
        padded = [43, 43, *map(get_context_id, tokens), 43, 43]
        windows = [
            padded[i : i + 2] + padded[i + 3 : i + 5] for i in range(len(tokens))
        ]
        if not tokens:
            return 0, 0.0
        targets = np.array([token_ids.get(token, 0) for token in tokens])
        total = sum(map(log_probability, map(tuple, windows), targets))
        # The training corpus has one rare token, which appears in none of these documents.
        return len(tokens), total + np.sum(targets == 0) * math.log(0.5 / 1.5)

    actual = values(score_documents(make_df(spark, EDGE_CASE_DOCUMENTS), model))
    expected = in_order(
        (doc_id, *compute_score(text)) for doc_id, text in EDGE_CASE_DOCUMENTS
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in expected], rel=1e-4
    )
    assert all((row[3] is None) == (row[1] == 0) for row in actual)


@pytest.mark.parametrize("carried", [3, 1000])
def test_rare_token_probability_is_proportional_to_count(spark, monkeypatch, carried):
    monkeypatch.setattr(lm_scoring, "CARRIED_COUNTS", carried, raising=False)
    counts = Counter({"often": 48, "x" * 70: 20, "seldom": 5, "twice": 2, "once": 1})
    corpus = make_df(spark, [(1, "the " * 100 + " ".join(counts.elements()))])
    model = train_language_model(corpus, vocabulary_size=1, syncs=1)
    scored = score_documents(
        make_df(spark, list(enumerate([*counts, "never", "the"]))), model
    )
    *rare, unseen, common = (math.exp(row[2]) for row in values(scored))
    assert [prob / rare[-1] for prob in rare] == pytest.approx(
        list(counts.values()), rel=1e-4
    )
    assert unseen < rare[-1] and sum(rare) + unseen + common == pytest.approx(
        1, rel=1e-4
    )


def test_distinguishes_out_of_vocabulary_context_tokens(spark):
    pairs = ["left a", "right b"]
    corpus = make_df(spark, list(enumerate(pairs * 1000)))
    model = train_language_model(corpus, vocabulary_size=2, step_tokens=32, syncs=1)
    assert model.vocabulary.to_pylist() == ["a", "b"]
    (batch,) = model.network.windows(*model.encode(pa.array(pairs)), 100)
    assert np.exp(model.network.log_probabilities(*batch))[[1, 3]].min() > 0.9


def test_training_is_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "SHARD_TOKENS", 2000)
    corpus = make_df(spark, [(n, generate_sentences(n)) for n in range(50)])
    inputs = corpus.coalesce(1), corpus.repartition(7)
    baseline, repartitioned = (
        train_language_model(df, step_tokens=64, syncs=2) for df in inputs
    )
    assert np.array_equal(baseline.network.state, repartitioned.network.state)


def test_long_token_is_included_in_vocabulary(spark):
    token, unseen = "-" * 72, "-" * 73
    model = train_language_model(
        make_df(spark, [(1, f"{token} a " * 50 + token)]), vocabulary_size=1
    )
    assert (
        model.encode(pa.array([token]))[0].tolist()
        == [1]
        != model.encode(pa.array([unseen]))[0]
    )


def test_trains_and_scores_empty_corpus(spark):
    model = train_language_model(make_df(spark, []), syncs=1)
    assert score_documents(make_df(spark, []), model).collect() == []
    scored = score_documents(make_df(spark, [(1, "a b"), (2, None)]), model)
    assert values(scored) == [(1, 2, 0.0, 1.0), (2, 0, 0.0, None)]
