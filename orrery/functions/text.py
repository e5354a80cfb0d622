"""Column expressions for name normalization, message formatting and percentages."""

import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    char_length,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    lower,
    octet_length,
    split,
    substring,
    transform,
    translate,
    try_divide,
    upper,
    when,
)

# Letters that have no Unicode decomposition but compare equal to other letters. The last entry
# (dotless i) is needed because a JVM in a Turkish locale lowercases every I to it.
_SPECIAL_CHAR_FOLDS = {"ß": "ss", "æ": "ae", "œ": "oe", "ς": "σ", "ı": "i"}

# Hangul syllables are decomposed arithmetically, as a lookup table would slow every query plan.
_HANGUL_SYLLABLES = range(0xAC00, 0xAC00 + 19 * 588)


@cache
def _build_folding_map() -> dict[str, str]:
    """Map lowercase letters and accents to their folded forms using the Unicode database."""
    chars = [
        chr(code) for code in range(0x80, 0x30000) if code not in _HANGUL_SYLLABLES
    ]
    composed = (char for char in chars if unicodedata.decomposition(char)[:1].isalnum())
    decomposed = {char: unicodedata.normalize("NFD", char) for char in composed}
    accents = set(map(chr, range(0x300, 0x370)))
    for base, *marks in decomposed.values():
        if all(map(unicodedata.combining, marks)) and not unicodedata.combining(base):
            accents.update(marks)
    base_folds = dict.fromkeys(sorted(accents), "") | _SPECIAL_CHAR_FOLDS
    for char in filter(str.islower, chars):
        if stroke_match := re.fullmatch(
            "LATIN SMALL LETTER (.) WITH STROKE", unicodedata.name(char)
        ):
            base_folds[char] = stroke_match[1].lower()
    table = str.maketrans(base_folds)
    return {
        char: decomposed[char].translate(table)
        for char in decomposed
        if char == char.lower()
    } | base_folds


def _decompose_hangul(syllable: Column) -> Column:
    """Decompose a Hangul syllable into two or three Unicode jamo; return null for other characters."""

    def get_jamo(start: int, count: int, offset: Column) -> Column:
        return substring(
            lit("".join(map(chr, range(start, start + count)))), offset + 1, 1
        )

    index = F.ascii(syllable) - _HANGUL_SYLLABLES.start
    jamo = concat_ws(
        "",
        get_jamo(0x1100, 19, (index / 588).cast("int")),
        get_jamo(0x1161, 21, (index % 588 / 28).cast("int")),
        when(index % 28 > 0, get_jamo(0x11A7, 28, index % 28)),
    )
    return when((index >= 0) & (index < len(_HANGUL_SYLLABLES)), jamo)


def has_non_ascii(text: Column) -> Column:
    return octet_length(text) > char_length(text)


def collation_key(name: Column | str) -> Column:
    """Normalize a name for comparison and sorting: decompose it, strip accents and fold case.

    Spaces are significant, including trailing ones. A case- and accent-insensitive collation is
    equivalent, but is ten times as expensive for ASCII names and prevents hash aggregation. For
    the fact table, ``operators.names`` computes this key once per distinct name.
    """
    name = col(name) if isinstance(name, str) else name
    # Characters to remove go last, because ``translate`` deletes those with no replacement.
    source_chars = [
        char
        for size in (1, 0)
        for char, folded in _build_folding_map().items()
        if len(folded) == size
    ]
    expansions = (
        f"'{char}', '{folded}'"
        for char, folded in _build_folding_map().items()
        if len(folded) > 1
    )
    expansion_map = expr(f"map({', '.join(expansions)})")
    translated = translate(
        lower(upper(name)),
        "".join(source_chars),
        "".join(map(_build_folding_map().get, source_chars)),
    )
    chars = transform(
        split(translated, ""),
        lambda c: coalesce(expansion_map[c], _decompose_hangul(c), c),
    )
    folded = when(has_non_ascii(name), array_join(chars, ""))
    return coalesce(folded, lower(name), lit(""))


def message(*parts: Column | str) -> Column:
    """Concatenate string literals and column values, returning null if any value is null."""
    return concat(*(lit(part).cast("string") for part in parts))


def divide_and_round(dividend: Column, divisor: Column) -> Column:
    """Divide two integers and round half up to two decimals; return null for a zero divisor."""
    return F.round(
        try_divide(dividend.cast("decimal(26,0)"), divisor.cast("decimal(19,0)")), 2
    )


def percent(part: Column, total: Column) -> Column:
    return divide_and_round(part * 100, total).cast("decimal(5,2)")
