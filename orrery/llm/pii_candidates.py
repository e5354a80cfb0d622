"""SQL expressions that extract candidate PII spans and their features from text.

All expressions are evaluated per row, in roughly linear time in the document length.
"""

from __future__ import annotations

from typing import NamedTuple

CONTEXT_CHARS = 40


def let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in ``body`` so Spark evaluates it once, not per array element."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan(array_name: str, combine_template: str) -> str:
    """Return SQL for an inclusive prefix scan of a named array, doubling the stride each step."""
    strides = f"transform(sequence(0, length(bin(size({array_name}))) - 1), n -> shiftleft(1, n))"
    combined = combine_template.format("own", "sofar[place - width]")
    step = f"transform(sofar, (own, place) -> if(place < width, own, {combined}))"
    return f"aggregate({strides}, {array_name}, (sofar, width) -> {step})"


def _regex_count(pattern: str) -> str:
    return f"regexp_count(c.span, r'{pattern}')"


def _regex_matches(field: str, pattern: str) -> str:
    return f"regexp_like(c.{field}, r'{pattern}')"


def _digit_count_between(min_digits: int, max_digits: int) -> str:
    return _regex_matches(
        "span", rf"\A(?:[^0-9]*+[0-9]){{{min_digits},{max_digits}}}+\z"
    )


_PASSES_LUHN = """aggregate(
    transform(
        reverse(regexp_extract_all(c.span, '[0-9]', 0)),
        (digit, n) -> if(n % 2 = 0, int(digit), array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(digit)])
    ), 0, (total, term) -> total + term) % 10 = 0"""
_IS_IPV4 = _regex_matches(
    "span", r"\A(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|\z)){4}\z"
)


class CandidateGenerator(NamedTuple):
    """Generates the leftmost matches of ``pattern`` in texts that pass the ``sign`` prefilter.

    The prefilter is cheaper than the pattern. A match that satisfies ``rule`` is always treated as
    PII; all others are scored by the model.
    """

    kind: str
    pattern: str
    sign: str = "has_digit"
    rule: str = "false"


# Lookbehinds and possessive quantifiers only prevent backtracking and retries on a failing match.
GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        sign="contains(plain, '@')",
        rule="true",
    ),
    CandidateGenerator(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", rule=_IS_IPV4
    ),
    CandidateGenerator(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        rule=f"{_digit_count_between(12, 19)} AND {_PASSES_LUHN}",
    ),
    CandidateGenerator(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", rule=_digit_count_between(9, 15)
    ),
    CandidateGenerator(
        "email",
        r"(?<![\w.%+-])[\w.%+-]++ ?[(\[]at[)\]] ?[\w-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[\w-]++)++",
        sign="contains(plain, '[at]') OR contains(plain, '(at)')",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])\p{XDigit}{1,4}+(?::\p{XDigit}{0,4}+){2,7}+(?![\w:])",
        sign="has_digit AND contains(plain, ':')",
    ),
    CandidateGenerator(
        "phone",
        r"(?:\([0-9]{2,5}\)|[0-9](?<![0-9]{2})[0-9]{1,4})(?:[ ./-]?[0-9]{2,8}+){1,4}+(?![0-9])",
    ),
    # The greedy patterns above can also consume an adjacent number. These two stop before it.
    CandidateGenerator(
        "card", "[0-9]{4}(?<![0-9]{5})(?:[0-9]{9,15}+|(?:[ -][0-9]{4}){3})(?![0-9])"
    ),
    CandidateGenerator(
        "phone", r"\+[0-9]{1,3}[ .-]\(?[0-9]{1,4}\)?(?:[ .-][0-9]{3,4}){2}(?![0-9])"
    ),
    CandidateGenerator(
        "identity",
        r"[0-9]{3}(?<![0-9]{4})"
        r"(?:[ -]?[0-9]{2}[ -]?[0-9]{4}|(?:\.[0-9]{3}){2}-[0-9]{2}|[0-9]{5}[A-Z])(?![0-9])",
    ),
    CandidateGenerator(
        "iban", r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"
    ),
    CandidateGenerator(
        "birthday", r"[0-9]{1,4}+(?<![0-9]{5})[./-][0-9]{1,2}[./-][0-9]{2,4}+(?![0-9])"
    ),
    CandidateGenerator(
        "address",
        r"[0-9]{1,5}+ (?:\p{Lu}\p{Ll}{1,20}+ ){1,3}(?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive)\b",
    ),
    CandidateGenerator("secret", r"(?<![\w+-])[\w+-]{20,}+={0,2}"),
)
KINDS = tuple(dict.fromkeys(generator.kind for generator in GENERATORS))

# Keywords that typically precede a value, in English, German, French and Spanish.
_CONTEXT_KEYWORDS = {
    "phone": "tel|t[eé]l[eé]phone|tel[eé]fono?|phone|mobile|m[oó]vil|cell|fax|call",
    "payment": "card|visa|amex|iban|account|karte|konto|carte|compte|tarjeta|cuenta",
    "identity": "ssn|social security|passport|tax id|cpf|dni|ausweis",
    "birth": "born|birth|birthday|dob|geboren|n[eé]e? le|nacid[oa]",
    "secret": "token|key|secret|password|passwort|bearer|clave",
    "network": "ip|host|client|from",
    "harmless": "isbn|order|invoice|tracking|serial|sku|part|item|ref|doi|page|pages|pp|version"
    "|build|section|commit|sha|checksum|digest|uuid|total|timestamp|bestellung|commande|pedido",
}
_UNITS = "%|€|kg|km|ms|mb|gb|bytes|usd|eur|euros|dollars|people|units|years"
_DATE = r"\A(?:[0-9]{1,2}[./-]){2}(?:19|20)[0-9]{2}|\A(?:19|20)[0-9]{2}(?:[./-][0-9]{1,2}\b){2}"

FEATURES = {
    **{f"generator_{n}": f"c.generator = {n}" for n in range(len(GENERATORS))},
    "length": "length(c.span)",
    "digits": _regex_count("[0-9]"),
    "capitals": _regex_count("[A-Z]"),
    "beyond_hex": _regex_count("[G-Zg-z]"),
    "distinct": "size(array_distinct(split(c.span, '')))",
    "groups": _regex_count("[0-9]+"),
    "first_group": "length(regexp_extract(c.span, '[0-9]+', 0))",
    "last_group": "length(regexp_extract(reverse(c.span), '[0-9]+', 0))",
    "longest_group": "array_max(transform(split(c.span, '[^0-9]+'), run -> length(run)))",
    "spaces": _regex_count(" "),
    "hyphens": _regex_count("-"),
    "dots": _regex_count(r"\."),
    "colons": _regex_count(":"),
    "luhn": _PASSES_LUHN,
    "dials": _regex_matches("span", r"\A[0(+]"),
    "date": _regex_matches("span", _DATE),
    **{
        f"{name}_cue": _regex_matches(
            "before", rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}}).{{0,14}}\z"
        )
        for name, keywords in _CONTEXT_KEYWORDS.items()
    },
    "attached_before": _regex_matches("before", r"(?:[\w/$€£#)+]|[0-9][.,:]|\w-)\z"),
    "attached_after": _regex_matches("after", r"\A(?:[\w/]|[.,:-]\w)"),
    "number_before": _regex_matches("before", r"[0-9)] \z"),
    "number_after": _regex_matches("after", r"\A [0-9]"),
    "unit": _regex_matches("after", rf"(?i)\A ?(?:{_UNITS})(?!\p{{L}})"),
}


def generate_candidates(text: str) -> str:
    """Return SQL for an array of candidate structs from all generators. Candidates may overlap.

    Each has ``start`` and ``end`` offsets in code points, its ``generator`` index, the matched text
    as ``span``, and the context ``before`` and ``after`` it.
    """
    delimited_texts = (
        f"if({generator.sign}, regexp_replace(plain, r'{generator.pattern}', chr(0) || '$0' || chr(0)), '')"
        for generator in GENERATORS
    )
    # Splitting on the NUL delimiters yields alternating unmatched and matched parts.
    matches = f"""transform(sequence(1, size(parts) - 2, 2), at -> named_struct(
        'start', ends[at - 1], 'end', ends[at], 'generator', generator, 'span', parts[at],
        'before', substring(parts[at - 1], -{CONTEXT_CHARS}),
        'after', substring(parts[at + 1], 1, {CONTEXT_CHARS})))"""
    end_offsets = let(
        "sizes",
        "transform(parts, part -> length(part))",
        prefix_scan("sizes", "{} + {}"),
    )
    split_texts = f"transform(array({', '.join(delimited_texts)}), marked -> split(marked, chr(0)))"
    split_texts = let("has_digit", "regexp_like(plain, '[0-9]')", split_texts)
    split_texts = let("plain", f"replace({text}, chr(0), chr(1))", split_texts)
    candidates = f"if(size(parts) = 1, array(), {let('ends', end_offsets, matches)})"
    return f"flatten(transform({split_texts}, (parts, generator) -> {candidates}))"


def select_by_generator(expressions: list[str]) -> str:
    """Return a SQL ``CASE`` that selects the expression for the generator of candidate ``c``."""
    cases = (f"WHEN {i} THEN {expr}" for i, expr in enumerate(expressions))
    return f"CASE c.generator {' '.join(cases)} END"


def feature_vector() -> str:
    """Return SQL for the ``FEATURES`` of candidate ``c`` as an integer array."""
    return f"array({', '.join(f'int({feature})' for feature in FEATURES.values())})"
