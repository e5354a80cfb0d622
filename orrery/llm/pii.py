"""Detect and redact PII in pure Spark SQL, using boosted trees over candidate spans.

High-recall patterns generate the candidates (``pii_candidates``). Email addresses, IPv4 addresses,
card numbers and international phone numbers that pass validation are marked as certain. The trees
score all other candidates on format and context, and a per-kind threshold on the calibrated
probability decides which are selected.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, xxhash64

from orrery.llm.boosted_trees import BoostedTrees, fit_platt_scaling, sigmoid
from orrery.llm.pii_candidates import (
    GENERATORS,
    KINDS,
    select_by_generator,
    generate_candidates,
    feature_vector,
    let,
    prefix_scan,
)
from orrery.llm.pii_examples import generate_synthetic_examples
from orrery.llm.tables import cast_id, coalesce_to_empty, read_corpus_table

TRAINING_ROWS = 20_000
NUM_TREES = 40
MAX_TREE_DEPTH = 5
# Required precision on the held-out candidates of each kind.
TARGET_PRECISION = 0.95
# A false negative costs more than an unnecessary redaction, so thresholds may be as low as this.
MIN_PROBABILITY = 0.3
# Minimum intersection over union with a labelled span of the same kind for a positive label.
MIN_OVERLAP = 0.75

_KIND = select_by_generator([f"'{generator.kind}'" for generator in GENERATORS])
_IS_CERTAIN = select_by_generator([generator.rule for generator in GENERATORS])
_CERTAIN_KINDS = [
    generator.kind for generator in GENERATORS if generator.rule != "false"
]


class SpanModel(NamedTuple):
    """Boosted trees with their Platt scaling parameters and per-kind probability thresholds."""

    trees: BoostedTrees
    slope: float
    offset: float
    thresholds: dict[str, float]

    def probability(self) -> str:
        """Return SQL for the calibrated probability that candidate ``c`` is PII."""
        margin = let("f", feature_vector(), self.trees.as_sql("f"))
        return f"1 / (1 + exp(-({self.slope}D * {margin} + {self.offset}D)))"


def _find_precision_threshold(
    probabilities: np.ndarray,
    positives: np.ndarray,
    totals: np.ndarray,
    precision: float,
) -> float:
    """Return the lowest probability threshold that achieves ``precision``, or 1 if none does."""
    for threshold in np.arange(100 * MIN_PROBABILITY, 100) / 100:
        if (
            positives[probabilities > threshold].sum()
            >= precision * totals[probabilities > threshold].sum()
        ):
            return float(threshold)
    return 1.0


def _label_candidates(labelled_df: DataFrame, sample_size: int) -> DataFrame:
    """Label the uncertain candidates in a sample and count them by ``features``, kind and split."""
    intersection = "least(c.end, s.end) - greatest(c.start, s.start)"
    union = "greatest(c.end, s.end) - least(c.start, s.start)"
    is_match = f"s.kind = {_KIND} AND {intersection} >= {MIN_OVERLAP}D * ({union})"
    hashed_df = labelled_df.select(coalesce_to_empty("text"), "spans").withColumn(
        "draw", xxhash64("text")
    )
    return (
        hashed_df.orderBy("draw")
        .limit(sample_size)
        .repartition(labelled_df.sparkSession.sparkContext.defaultParallelism, "draw")
        .selectExpr("spans", "draw", f"explode({generate_candidates('text')}) AS c")
        .filter(f"NOT {_IS_CERTAIN}")
        .selectExpr(
            f"{feature_vector()} AS features",
            f"{_KIND} AS kind",
            "pmod(draw, 4) = 0 AS held_out",
            f"exists(spans, s -> {is_match}) AS positive",
        )
        .groupBy("features", "kind", "held_out")
        .agg(count_if("positive"), count("*"))
    )


def train_span_model(
    labelled_df: DataFrame,
    training_rows: int = TRAINING_ROWS,
    precision: float = TARGET_PRECISION,
) -> SpanModel:
    """Train on a hash-based sample of at most ``training_rows`` rows of ``text`` and ``spans``.

    A span is a struct of ``kind``, ``start`` and ``end``; null ``spans`` are treated as empty.
    The trees are fit on 75% of the texts, with the rest held out for calibration and threshold
    selection.
    """
    count_rows = sorted(_label_candidates(labelled_df, training_rows).collect())
    if len({row.held_out for row in count_rows}) < 2:
        raise ValueError(
            "the labelled rows hold too few doubtful candidates to learn from"
        )
    features, kinds, held_out, positives, totals = map(np.array, zip(*count_rows))
    trees = BoostedTrees(
        features[~held_out],
        positives[~held_out],
        totals[~held_out],
        NUM_TREES,
        MAX_TREE_DEPTH,
    )
    margins = trees.margins(features)
    slope, offset = fit_platt_scaling(
        margins[held_out], positives[held_out], totals[held_out]
    )
    stats = np.stack([sigmoid(slope * margins + offset), positives, totals])
    thresholds = {
        kind: _find_precision_threshold(
            *stats[:, held_out & (kinds == kind)], precision
        )
        for kind in KINDS
    }
    return SpanModel(trees, slope, offset, thresholds)


def _select_spans(text: str, model: SpanModel) -> str:
    """Return SQL selecting certain spans, plus above-threshold ones no selected span contains."""
    rank = select_by_generator(
        [str(KINDS.index(generator.kind)) for generator in GENERATORS]
    )
    scored_span = f"""named_struct(
        'start', c.start, 'shorter', -c.end, 'doubtful', NOT sure,
        'doubt', if(sure, 0D, 1 - {model.probability()}), 'rank', {rank})"""
    scored = f"transform({generate_candidates(text)}, c -> {let('sure', _IS_CERTAIN, scored_span)})"
    thresholds = ", ".join(f"{model.thresholds[kind]}D" for kind in KINDS)
    selected = f"filter({scored}, s -> NOT s.doubtful OR 1 - s.doubt > array({thresholds})[s.rank])"
    running_max_end = let(
        "ends",
        "transform(chosen, s -> -s.shorter)",
        prefix_scan("ends", "greatest({}, {})"),
    )
    outer_spans = "filter(chosen, (s, n) -> if(s.doubtful AND n > 0, -s.shorter > reach[n - 1], true))"
    filtered = let(
        "chosen", f"sort_array({selected})", let("reach", running_max_end, outer_spans)
    )
    sorted_spans = (
        f"sort_array(transform({filtered}, s -> struct(s.start, s.rank, s AS s))).s"
    )
    return f"""transform({sorted_spans}, s -> named_struct(
        'kind', array{KINDS}[s.rank], 'start', s.start, 'end', -s.shorter,
        'certain', NOT s.doubtful, 'probability', 1 - s.doubt))"""


def _redact_spans(text: str, spans: str) -> str:
    """Return SQL replacing each span with ``[KIND]``. Overlapping spans share the first's tag."""

    def slice_text(start: str, end: str) -> str:
        # UTF-32 allows constant-time code point indexing. The decoder strips the leading BOM.
        code_units = f"substring(units, 4 * {start} + 1, 4 * ({end} - {start}))"
        return f"decode(concat(X'0000FEFF', {code_units}), 'UTF-32')"

    tags = ", ".join(f"'{kind}', '[{kind.upper()}]'" for kind in KINDS)
    segment = f"if(s.start < reach[n], '', {slice_text('reach[n]', 's.start')} || map({tags})[s.kind])"
    suffix = slice_text("reach[size(found)]", "length(whole)")
    body = f"array_join(transform(found, (s, n) -> {segment}), '') || {suffix}"
    running_max_end = let(
        "ends", "concat(array(0), found.end)", prefix_scan("ends", "greatest({}, {})")
    )
    body = let("reach", running_max_end, let("units", "encode(whole, 'UTF-32')", body))
    return let(
        "whole", text, let("found", spans, f"if(size(found) = 0, whole, {body})")
    )


def detect_pii(documents: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Return each row's ``doc_id``, ``spans`` and ``redacted`` text, in one scan with no shuffle.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, a ``certain`` flag
    and a ``probability``. Spans are sorted by start, then in ``KINDS`` order. Among uncertain spans
    with the same offsets, the most probable is kept. If no model is given, one is trained on
    synthetic examples; training on labelled text from your own corpus gives better probabilities.

    Null text is treated as empty and has no spans. Long texts are scanned in full. Null ids and
    duplicate rows are preserved, other columns are ignored, and an empty table produces no rows.
    """
    model = model or train_span_model(
        generate_synthetic_examples(documents.sparkSession)
    )
    text_df = documents.select(cast_id("doc_id"), coalesce_to_empty("text"))
    spans_df = text_df.selectExpr("*", f"{_select_spans('text', model)} AS spans")
    return spans_df.selectExpr(
        "doc_id", "spans", f"{_redact_spans('text', 'spans')} AS redacted"
    )


def span_digests(spans_df: DataFrame) -> DataFrame:
    """Return per-kind counts and a checksum of each row's certain spans, plus all spans as text."""

    def serialize_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    def count_spans(kind: str) -> str:
        return f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}"

    return spans_df.selectExpr(
        "doc_id", "spans", "filter(spans, s -> s.certain) AS base"
    ).selectExpr(
        "doc_id",
        *map(count_spans, _CERTAIN_KINDS),
        f"sha2({serialize_spans('base')}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
    )


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans and its counts of certain spans."""
    return span_digests(detect_pii(read_corpus_table(spark, folder, "documents")))
