"""Extract a page's main text as the contiguous token span with the highest total score.

Words score positive and tags negative (Pasternack and Roth, "Extracting Article Text from the Web
with Maximum Subsequence Segmentation", 2009). Weights are learned from labelled pages: the more
often a feature occurs in the content, the higher a word's score and the lower a tag's penalty.
Features are the token type, its block's length and link density, and the enclosing CSS class words.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, length, lit, xxhash64

from orrery.llm.html_tokens import Token, tokenize_html
from orrery.llm.tables import cast_id, coalesce_to_empty, read_corpus_table
from orrery.operators.lookup import Lookup

TRAINING_PAGES = 2000
# Penalty for a tag that never occurs in the content, relative to a word that always does.
TAG_COST = 3.25
# Smoothing strength: the weight of a feature's prior, as a pseudo-count of labelled tokens.
PRIOR_TOKENS = 20
# Prior odds multiplier per zone, applied only when the labels did not come from semantic markup.
MARK_ODDS = {"article": 100.0, "beside": 0.0001}

# A token's feature, optionally followed by its CSS class words (``Token.place``).
Feature = tuple[str, ...]

_ARTICLE_TAG_PATTERN = r"(?i)<(article|main)[\s>]"


class FeatureWeights(dict):
    """Per-token weight of each feature, computed from its counts (inside, outside) the content.

    If ``heed_marks`` is false, ``article`` and ``main`` elements get no special treatment.
    """

    def __init__(
        self,
        counts: Mapping[Feature, tuple[int, int]] | None = None,
        heed_marks: bool = True,
    ):
        self.counts = dict(counts or {})
        self.heed_marks = heed_marks

    def score(self, token: Token) -> float:
        kind, zone, block_kind = token.feature
        feature = kind, zone if self.heed_marks else "unmarked", block_kind
        has_class_counts = (
            token.place and (kind, "unmarked", block_kind, token.place) in self.counts
        )
        return (
            token.count * self[(*feature, token.place) if has_class_counts else feature]
        )

    def __missing__(self, feature: Feature) -> float:
        content_prob = self._share(feature)
        self[feature] = (
            content_prob if feature[0] == "word" else -TAG_COST * (1 - content_prob)
        )
        return self[feature]

    def _share(self, feature: Feature) -> float:
        inside, outside = self.counts.get(feature, (0, 0))
        return (inside + PRIOR_TOKENS * self._prior(feature)) / (
            inside + outside + PRIOR_TOKENS
        )

    def _prior(self, feature: Feature) -> float:
        kind, zone, block_kind, *class_words = feature
        if zone != "unmarked":
            content_prob = self._share((kind, "unmarked", block_kind, *class_words))
            weighted = content_prob * MARK_ODDS[zone]
            return weighted / (weighted + 1 - content_prob)
        if class_words:
            return self._share((kind, zone, block_kind))
        if block_kind == "menu":
            return 0.001
        if kind == "container" or block_kind == "links":
            return 0.1
        return 0.7 if block_kind == "bare" else 0.9


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Find the slice with the highest positive sum in one pass. Ties go to the first."""
    best_span = slice(0, 0)
    best_sum = 0.0
    start = 0
    current_sum = 0.0
    for index, score in enumerate(scores):
        if current_sum <= 0:
            start, current_sum = index, 0.0
        current_sum += score
        if current_sum > best_sum:
            best_span = slice(start, index + 1)
            best_sum = current_sum
    return best_span


def _is_boilerplate(token: Token) -> bool:
    return token.feature[1] == "furniture"


def _blocks(tokens: Iterable[Token]) -> Iterator[tuple[int, str]]:
    for block_id, block_tokens in groupby(tokens, lambda token: token.block):
        if words := "".join(token.text for token in block_tokens).split():
            yield block_id, " ".join(words)


def main_text(html: str, weights: FeatureWeights) -> str:
    """Return the top-scoring span as whitespace-normalised blocks separated by blank lines.

    Elements marked as boilerplate (menus, adverts, comments, etc.) are removed first. A contiguous
    span cannot skip an advert in the middle of an article, and would otherwise end there.
    """
    tokens = [token for token in tokenize_html(html) if not _is_boilerplate(token)]
    best_span = find_max_subarray(map(weights.score, tokens))
    return "\n\n".join(text for _, text in _blocks(tokens[best_span]))


def _extract_labelled_tokens(
    html: str, content: str | None
) -> Iterator[tuple[Feature, bool, int]]:
    """Yield ``(feature, is_content, count)`` training examples for each token.

    Every token is emitted with the ``unmarked`` zone. To avoid label leakage, it is also emitted
    with its actual zone only when the label does not come from the markup.
    """
    tokens = tokenize_html(html)
    for token, is_content in zip(tokens, _label_tokens(tokens, content)):
        kind, zone, block_kind = token.feature
        for feature_zone in {"unmarked", "unmarked" if content is None else zone} - {
            "furniture"
        }:
            yield (kind, feature_zone, block_kind), is_content, token.count
            if token.place and zone != "furniture":
                yield (
                    kind,
                    feature_zone,
                    block_kind,
                    token.place,
                ), is_content, token.count


def _label_tokens(tokens: Sequence[Token], content: str | None) -> list[bool]:
    if content is None:
        labels = [token.feature[1] == "article" for token in tokens]
        return labels if any(labels) else []
    content_blocks = {" ".join(block.split()) for block in content.split("\n\n")}
    matched_ids = [
        block_id for block_id, text in _blocks(tokens) if text in content_blocks
    ]
    return [
        bool(matched_ids) and matched_ids[0] <= token.block <= matched_ids[-1]
        for token in tokens
    ]


def learn_weights(
    pages: DataFrame,
    content_col: str | None = None,
    training_pages: int = TRAINING_PAGES,
) -> FeatureWeights:
    """Learn weights from a hash-based sample of at most ``training_pages`` distinct labelled pages.

    ``content_col`` names the column with the ground-truth main text of each page's ``html``. If it
    is omitted, training uses pages with an ``article`` or ``main`` element; that markup then serves
    only as the label and does not affect scoring. With no labelled pages, the weights fall back to
    the priors.
    """

    def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_counts = Counter()
        for batch in batches:
            for html, label in zip(batch["html"], batch["label"]):
                for feature, is_content, count in _extract_labelled_tokens(
                    html.as_py(), label.as_py()
                ):
                    token_counts[feature, is_content] += count
        for (feature, is_content), count in token_counts.items():
            label_counts = {
                "inside": [count * is_content],
                "outside": [count * (not is_content)],
            }
            yield pa.record_batch({"feature": [list(feature)], **label_counts})

    label = col(content_col) if content_col else lit(None).cast("string")
    labelled_df = (
        pages.filter(
            label.isNotNull()
            if content_col
            else col("html").rlike(_ARTICLE_TAG_PATTERN)
        )
        .select(coalesce_to_empty("html"), label.alias("label"))
        .withColumn("draw", xxhash64("html", "label"))
    )
    sample_keys_df = (
        labelled_df.select("draw").distinct().orderBy("draw").limit(training_pages)
    )
    sample_df = (
        Lookup(sample_keys_df, ["draw"])
        .matching(labelled_df, stored_keys=False)
        .distinct()
    )
    counts_df = sample_df.mapInArrow(
        count_features, "feature array<string>, inside bigint, outside bigint"
    )
    totals = counts_df.groupBy("feature").sum("inside", "outside").collect()
    feature_counts = {
        tuple(feature): (inside, outside) for feature, inside, outside in totals
    }
    return FeatureWeights(
        feature_counts, heed_marks=bool(content_col) or not feature_counts
    )


def extract_main_text(pages: DataFrame, weights: FeatureWeights) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` (see :func:`main_text`) and ``n_chars`` in one scan.

    Null or empty pages, and pages without content, produce an empty string. Long or malformed pages
    are parsed in full, in linear time. Null ids, null URLs and duplicate rows are preserved, other
    columns are ignored, and empty input returns no rows.
    """

    @arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [main_text(html.as_py(), weights) for html in batch], pa.string()
            )

    texts_df = pages.select(
        cast_id("page_id"), "url", extract(coalesce_to_empty("html")).alias("text")
    )
    return texts_df.withColumn("n_chars", length("text").cast("bigint"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, using weights learned from pages with semantic markup."""
    pages = read_corpus_table(spark, folder, "pages")
    return extract_main_text(pages, learn_weights(pages))
