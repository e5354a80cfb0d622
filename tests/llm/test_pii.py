"""All names, addresses, numbers and keys in these tests are synthetic."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from orrery.llm.boosted_trees import BoostedTrees, fit_platt_scaling, sigmoid
from orrery.llm.pii import detect_pii, span_digests, train_span_model
from orrery.llm.pii_examples import generate_synthetic_examples
from tests.llm.support import EDGE_CASE_DOCUMENTS, make_df, in_order
from tests.support import executed_plan, values


def digits(span: str) -> list[int]:
    return [int(char) for char in span if char.isdigit()]


def is_card(span: str) -> bool:
    luhn_terms = (
        sum(divmod(digit << n % 2, 10)) for n, digit in enumerate(digits(span)[::-1])
    )
    return 12 <= len(digits(span)) <= 19 and sum(luhn_terms) % 10 == 0


_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda span: max(map(int, span.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda span: 9 <= len(digits(span)) <= 15),
}
_FRAGMENTS = [
    *"@@...  -+()_a0\0\né🪐",
    "1",
    "25",
    "256",
    "007",
    "x.org",
    "4111 1111 1111 1111",
    "1.2.3",
]


def reference_pii_spans(text: str | None) -> list[str]:
    matches = (
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, is_valid)) in enumerate(_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    return [span for _, _, span in sorted(matches)]


@pytest.fixture(scope="module")
def model(spark):
    return train_span_model(generate_synthetic_examples(spark))


def redacted(spark, model, texts) -> list[str]:
    pii_df = detect_pii(make_df(spark, list(enumerate(texts))), model)
    return [text for _, text in values(pii_df, "doc_id", "redacted")]


def test_rule_based_spans_match_regex_reference(spark, model):
    rng = random.Random(1)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((n, "".join(rng.choices(_FRAGMENTS, k=40))) for n in range(10, 1500)),
    ]
    rows.append(
        (9, "a@b.c_d@e.f +1 (017) 555-7713 1.2.3.4.5.6.7.8 000255.0.0.1 1.2.3.456")
    )

    def build_expected_row(doc_id: int | None, text: str | None) -> tuple:
        spans = reference_pii_spans(text)
        counts = (sum(span.startswith(kind) for span in spans) for kind in _RULES)
        return doc_id, *counts, sha256(",".join(spans).encode()).hexdigest(), spans

    actual = values(span_digests(detect_pii(make_df(spark, rows), model)))
    expected = in_order(build_expected_row(*row) for row in rows)
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert all(
        set(want[-1]) <= set(got[-1].split(",")) for got, want in zip(actual, expected)
    )
    assert np.sum([row[1:5] for row in actual], axis=0).min() > 10


def test_classifies_ambiguous_spans_by_format_and_context(spark, model):
    cases = {
        "Write to ana [at] example [dot] org today": "Write to [EMAIL] today",
        "She was born on 04/17/1986, he says": "She was born on [BIRTHDAY], he says",
        "Please call (555) 010-4477.": "Please call [PHONE].",
        "paid with 4111 1111 1111 1112 twice": "paid with [CARD] twice",
        "or +1 (202) 555-0100 4111111111111112 10.0.0.1 too": "or [PHONE] [CARD] [IP] too",
        "SSN: 900-12-3456": "SSN: [IDENTITY]",
        "to DE00 1234 5678 9012 3456 78, thanks": "to [IBAN], thanks",
        "seen at 2001:db8::8a2e:7 again": "seen at [IP] again",
        "lives at 42 Maple Street now": "lives at [ADDRESS] now",
        'token = "0f1e2d3c4b5a69788796a5b4c3d2e1f001234567"': 'token = "[SECRET]"',
    }
    non_pii_texts = [
        "The report was updated 04/17/1986, he says",
        "Order no. 4111111111111112 has left",
        "see commit 0f1e2d3c4b5a69788796a5b4c3d2e1f001234567",
        "ISBN 978-3-161-48410-1, pages 112-118, 1998-2004, at 12:30:05",
        "version 10.0.19041.1348 has 149 597 870 km and pi is 3.1415926535897932",
        "3 Donaudampfschifffahrtsgesellschaften",
    ]
    assert redacted(spark, model, [*cases, *non_pii_texts]) == [
        *cases.values(),
        *non_pii_texts,
    ]


def test_precision_and_recall_on_held_out_examples(spark, model):
    examples = generate_synthetic_examples(spark, 2000, first=10**6).collect()
    documents_df = make_df(
        spark, [(n, example.text) for n, example in enumerate(examples)]
    )
    spans_df = detect_pii(documents_df, model).selectExpr("doc_id", "inline(spans)")
    predicted = set(values(spans_df, "doc_id", "kind", "start", "end"))
    expected = {
        (n, *span) for n, example in enumerate(examples) for span in example.spans
    }
    assert len(predicted & expected) > 0.95 * max(len(predicted), len(expected))


def test_distinguishes_injected_pii_from_similar_non_pii_values(spark, model, sample):
    pii_formats = [
        "(555) 01#-####",
        "555-01#-####",
        "9##-##-####",
        "4###" + " ####" * 3,
        "n#[at]x.de",
    ]
    non_pii_formats = ["19##-20##", "2##.##", "201#-0#-1#", "1#:3#:0#", "3######"]
    texts = values(spark.read.parquet(f"{sample}/documents.parquet"), "text")
    rng, rows, expected = random.Random(2), [], set()
    for doc_id, text in enumerate(
        text for (text,) in texts if not re.search("[0-9@]", text)
    ):
        words, template = text.split(" "), rng.choice(pii_formats + non_pii_formats)
        value = "".join(
            rng.choice("123456789") if char == "#" else char for char in template
        )
        words.insert(rng.randrange(len(words)), value)
        rows.append((doc_id, text := " ".join(words)))
        if template in pii_formats:
            expected.add((doc_id, text.index(value), text.index(value) + len(value)))
    spans_df = detect_pii(make_df(spark, rows), model).selectExpr(
        "doc_id", "inline(spans)"
    )
    predicted = set(values(spans_df, "doc_id", "start", "end"))
    assert len(predicted & expected) > 0.95 * max(len(predicted), len(expected), 100)


def test_training_labels_determine_redacted_spans(spark):
    def make_example(year: int) -> tuple:
        return f"{year}-1-30 and on 3.1.{year}", [
            {"kind": "birthday", "start": 0, "end": 9}
        ]

    rows = [*map(make_example, range(1900, 2000)), (None, None)]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    custom_model = train_span_model(make_df(spark, rows, schema), training_rows=80)
    assert redacted(spark, custom_model, ["2001-1-30 or 3.1.2001"]) == [
        "[BIRTHDAY] or 3.1.2001"
    ]
    with pytest.raises(ValueError, match="too few"):
        train_span_model(make_df(spark, [], schema))


def test_redaction_uses_code_point_offsets_and_merges_overlaps(spark, model):
    texts = [
        "\ufeff🪐 é\0 a@b.org\ufeff+1 202 555 0100 🪐",
        "x 10.0.0.1@10.0.0.2.org y",
        None,
    ]
    expected = ["\ufeff🪐 é\0 [EMAIL]\ufeff[PHONE] 🪐", "x [EMAIL] y", ""]
    assert redacted(spark, model, texts) == expected


def test_redaction_scales_to_long_and_pii_dense_texts(spark, model):
    texts = [
        "a" * 300_000 + " @",
        "1 " * 100_000,
        "0" * 200_000 + ".",
        "é a@b.org" * 30_000,
    ]
    assert redacted(spark, model, texts) == [*texts[:3], "é [EMAIL]" * 30_000]


def test_plan_has_no_shuffle_or_python_udf(spark, model, data_folder, capsys):
    documents_df = spark.read.parquet(f"{data_folder}/sf0.001/documents.parquet")
    plan = executed_plan(detect_pii(documents_df, model), capsys)
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow", "Pandas"))
    assert detect_pii(documents_df.limit(0), model).collect() == []


def test_boosted_trees_learn_xor_and_sql_margins_match_numpy(spark):
    features = np.random.default_rng(1).integers(0, 10, (400, 3))
    labels = (features[:, 0] > 6) ^ (features[:, 1] > 2)
    trees = BoostedTrees(features[:300], labels[:300], np.ones(300), trees=10, depth=3)
    assert ((trees.margins(features[300:]) > 0) == labels[300:]).all()
    features_df = make_df(
        spark, list(enumerate(features.tolist())), "n int, f array<int>"
    )
    sql_margins = values(features_df.selectExpr("n", f"{trees.as_sql('f')} AS margin"))
    assert [margin for _, margin in sql_margins] == pytest.approx(
        trees.margins(features)
    )


def test_platt_scaling_recovers_true_coefficients():
    margins = np.linspace(-9, 9, 50)
    totals = np.full(50, 10_000)
    positives = totals * sigmoid(0.5 * margins - 1)
    assert fit_platt_scaling(margins, positives, totals) == pytest.approx(
        [0.5, -1], abs=1e-3
    )
