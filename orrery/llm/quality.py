"""Evaluate document quality with threshold rules compiled into a single Spark expression."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from orrery.llm.tables import cast_id, coalesce_to_empty, read_corpus_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# The most common function words in each language.
STOP_WORDS = {
    "en": "the of and to a in is that it for was on with as be by are this at from have not or",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch",
    "fr": "de la le et les des en un du une que est pour qui dans par sur pas au avec ce il",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como",
}

_SPACE = r"\x20\x09-\x0D"
_SYMBOL = "[#*$%&|<>]"
_BULLET_LINE = r"\A\s*+[-*•‣◦▪]\s"
_ELLIPSES = ("...", "…")

# Ratios that rules can reference, mapped to their (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


class QualityRule(NamedTuple):
    """Inclusive bounds on a count or ratio, optionally restricted to the given ``languages``."""

    measure: str
    low: float = 0
    high: float = float("inf")
    languages: tuple[str, ...] = ()


# Based on Rae et al., "Scaling Language Models", 2021, appendix A.1. The duplicate line threshold
# is looser than theirs, which would reject a three-line document with one repeated notice.
RULES = (
    QualityRule("mean_word_length", low=3, high=10),
    QualityRule("symbols_per_word", high=0.1),
    QualityRule("stop_word_share", low=0.04, languages=tuple(STOP_WORDS)),
    QualityRule("capital_share", high=0.4),
    QualityRule("digit_share", high=0.4),
    QualityRule("words_per_line", low=2),
    QualityRule("duplicate_line_share", high=0.5),
    QualityRule("bullet_line_share", high=0.9),
    QualityRule("ellipsis_line_share", high=0.3),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once, even if ``body`` uses it repeatedly or in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def _count_matching(items: Column, predicate: Callable[[Column], Column]) -> Column:
    return size(F.filter(items, predicate))


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items with a duplicate key. Equal keys must be adjacent once items are sorted."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            return key(item).isin(
                *(key(get(sorted_items, index + offset)) for offset in (-1, 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return _let(sort_array(items), filter_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    Integers sort much faster than strings, so each trigram is first packed into a long, with its
    hash in the high bits and its position in the low bits. Only trigrams with matching hashes are
    then compared as strings.
    """

    def get_trigram(pos: Column) -> list[Column]:
        return [get(words, pos), get(words, pos + 1), get(words, pos + 2)]

    def pack_trigram(pos: Column) -> Column:
        return shiftleft(xxhash64(*get_trigram(pos)), 32).bitwiseOR(pos)

    def unpack_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(concat_ws(" ", *get_trigram(pos)).alias("text"), pos.alias("at"))

    packed_trigrams = transform(sequence(lit(0), size(words) - 3), pack_trigram)
    candidates = _find_duplicates(
        packed_trigrams, lambda packed: shiftright(packed, 32)
    )
    starts = _find_duplicates(
        transform(candidates, unpack_trigram), lambda item: item["text"]
    )["at"]
    positions = flatten(transform(starts, lambda pos: array(pos, pos + 1, pos + 2)))
    return when(size(words) > 3, size(array_distinct(positions))).otherwise(0)


def _ends_in_ellipsis(line: Column) -> Column:
    ascii_match, unicode_match = (
        rtrim(line, lit(" \t\r")).endswith(suffix) for suffix in _ELLIPSES
    )
    return ascii_match | unicode_match


def text_counts(text: Column) -> Column:
    """Return a struct of the counts used by quality rules. Blank lines are not counted."""
    lowercase_stop_words = " ".join(STOP_WORDS.values()).split()
    stop_words = sorted(
        {*lowercase_stop_words, *map(str.capitalize, lowercase_stop_words)}
    )

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_stop_words": _count_matching(words, lambda word: word.isin(stop_words)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_digits": regexp_count(text, lit("[0-9]")),
            "n_lines": size(lines),
            "n_bullet_lines": _count_matching(
                lines, lambda line: line.rlike(_BULLET_LINE)
            ),
            "n_ellipsis_lines": _count_matching(lines, _ends_in_ellipsis),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    words = array_remove(split(text, f"[{_SPACE}]"), "")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    return _let(
        words, lambda words: _let(lines, lambda lines: build_counts(words, lines))
    )


def quality_verdict(
    text: Column, language: Column, rules: Sequence[QualityRule] = RULES
) -> Column:
    """Compile rules into a struct of ``counts``, ``base_failed``, ``kept`` and ``failed_rules``."""

    def check_rule(rule: QualityRule, counts: Column) -> Column:
        if rule.measure in RATIOS:
            value = try_divide(*(counts[name] for name in RATIOS[rule.measure]))
        else:
            value = counts[rule.measure]
        is_applicable = language.isin(*rule.languages) if rule.languages else lit(True)
        return when(is_applicable & ~value.between(rule.low, rule.high), rule.measure)

    def build_verdict(counts: Column) -> Column:
        n_words = counts["n_words"]
        n_repeated = counts["n_repeat_words"]
        base_failed = (n_words < MIN_WORDS) | (
            100 * n_repeated > MAX_REPEATED_PERCENT * n_words
        )
        violations = array(*(check_rule(rule, counts) for rule in rules)).cast(
            "array<string>"
        )
        failed_rules = array_compact(violations)
        return struct(
            counts.alias("counts"),
            base_failed.alias("base_failed"),
            (~base_failed & (size(failed_rules) == 0)).alias("kept"),
            failed_rules.alias("failed_rules"),
        )

    return _let(text_counts(text), build_verdict)


def _row_verdict(documents: DataFrame, rules: Sequence[QualityRule]) -> Column:
    language = col("lang") if "lang" in documents.columns else lit(None)
    return quality_verdict(coalesce_to_empty("text"), language.cast("string"), rules)


def evaluate_quality(
    documents: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Return ``doc_id``, :func:`text_counts` fields and quality results per row, in a single scan.

    ``base_failed`` is true if a document has fewer than 50 words or more than half of its words are
    in repeated trigrams. ``kept`` is true if it passes that check and ``failed_rules`` is empty.
    Thresholds are inclusive, and a ratio with a zero denominator passes.

    Null or empty text has no words and fails; long text is not truncated. Language-specific rules
    are skipped if ``lang`` does not match, is null or is missing. Null ids and duplicate rows are
    preserved, other columns are ignored, and empty input returns no rows.
    """
    evaluated_df = documents.select(
        cast_id("doc_id"), _row_verdict(documents, rules).alias("verdict")
    )
    fields = ("counts.*", "base_failed", "kept", "failed_rules")
    return evaluated_df.select("doc_id", *(f"verdict.{field}" for field in fields))


def drop_low_quality(
    documents: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all columns and without a shuffle."""
    # Without coalesce, Spark adds its own null check and evaluates the expression twice.
    return documents.filter(
        coalesce(_row_verdict(documents, rules)["kept"], lit(False))
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it is suitable for training."""
    return evaluate_quality(read_corpus_table(spark, folder, "documents"))
