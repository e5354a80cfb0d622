import random
from collections import Counter

import pytest

from orrery.llm.quality import (
    QualityRule,
    document_quality,
    drop_low_quality,
    evaluate_quality,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    WORD_PATTERN,
    make_df,
    in_order,
    prose,
)
from tests.support import executed_plan, values

_BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def reference_base_metrics(doc_id, text) -> tuple:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def _generate_random_documents() -> list[tuple]:
    rng, fragments = random.Random(3), [
        "a",
        "b",
        "🪐",
        "#",
        " ",
        " ",
        "\n",
        "\r\n",
        "\u00a0",
    ]
    return [(n, "".join(rng.choices(fragments, k=n))) for n in range(300)]


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_DOCUMENTS, _generate_random_documents(), []]
)
def test_base_metrics_match_python_reference(spark, rows):
    quality_df = evaluate_quality(make_df(spark, rows))
    assert values(quality_df, *_BASE_COLUMNS) == in_order(
        reference_base_metrics(*row) for row in rows
    )


def test_each_rule_rejects_violating_document(spark):
    valid_text = prose(1)
    lines = [prose(seed, 20) for seed in range(6)]
    keywords = " ".join(word for word in prose(2).split() if len(word) > 3)
    # Synthetic low-quality texts, each violating exactly one rule.
    violations = {
        "mean_word_length": f"{valid_text} {'x' * 900}",
        "symbols_per_word": valid_text.replace("the", "the#|*"),
        "stop_word_share": keywords,
        "capital_share": f"{keywords.upper()} {prose(3, 50)}",
        "digit_share": " ".join(
            f"{word} 9876543{n}" for n, word in enumerate(valid_text.split())
        ),
        "words_per_line": prose(5, 60).replace(" ", "\n"),
        "duplicate_line_share": valid_text + "\nmenu" * 9,
        "bullet_line_share": "\n".join(f"- {line}" for line in lines),
        "ellipsis_line_share": "… \n".join(lines),
    }
    rows = [
        (n, text, "en") for n, text in enumerate([*violations.values(), valid_text])
    ]
    rows += [(90, keywords, "fi"), (91, keywords, None)]
    documents_df = make_df(spark, rows, "doc_id bigint, text string, lang string")
    actual = values(evaluate_quality(documents_df), "doc_id", "failed_rules", "kept")
    assert [row[1:] for row in actual] == [([name], False) for name in violations] + [
        ([], True)
    ] * 3
    filtered_df = drop_low_quality(documents_df)
    assert filtered_df.columns == documents_df.columns and values(
        filtered_df, "doc_id"
    ) == [(9,), (90,), (91,)]


def test_thresholds_are_inclusive(spark):
    documents_df = make_df(
        spark, [(n_words, prose(1, n_words)) for n_words in (49, 50, 60, 61)]
    )
    filtered_df = drop_low_quality(documents_df, [QualityRule("n_words", high=60)])
    assert values(filtered_df, "doc_id") == [(50,), (60,)]
    assert drop_low_quality(documents_df, []).count() == 3


def test_quality_filter_matches_labels_in_single_scan(spark, sample, capsys):
    quality_df = document_quality(spark, sample)
    plan = executed_plan(quality_df, capsys)
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow", "Generate"))
    labelled_rows = quality_df.join(
        spark.read.parquet(f"{sample}/labels.parquet"), "doc_id"
    ).collect()
    matches = [row.kept == row.quality for row in labelled_rows if row.n_words >= 50]
    assert sum(matches) >= 0.995 * len(matches) > 300
