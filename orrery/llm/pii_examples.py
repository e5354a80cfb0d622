"""Labelled PII training examples for corpora without labels. All values are synthetic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

NUM_EXAMPLES = 6000

# Maps each format placeholder to the characters it can expand to.
_ALPHABETS = {
    "#": "0123456789",
    "%": "123456789",
    "~": "abcdefghijklmnopqrstuvwxyz",
    "^": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "&": "0123456789abcdef",
    "!": "0123456789ABCDEF",
    "*": "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ",
}
_NEUTRAL_PREFIXES = "|and |is |the |at |(|. |, "
_DATES = "0%/1#/19##|19##-0%-2%|1#.0%.19##|%/%/200#|20%#-1%-0%|2%.%.20%#"
_HASHES = f"{'&' * 32}|{'&' * 40}|{'&' * 64}|{'!' * 40}"
_UUID = "&&&&&&&&-&&&&-&&&&-&&&&-&&&&&&&&&&&&"
_RANGES = "19##-20##|%#-%##|%##-%##|%###-%###|19## 19## 20## 20#% 20##"
_IDENTIFIERS = "~~~^~~~~~^~~~~~~^~~~~#|~~~_~~~~~~_~~~~_~~~~~_#"
_NUMERIC_PREFIXES = "|%##.%# |%# %### |20## "
_NUMERIC_SUFFIXES = "| %##.%#| %#######| 20##"
_ID_DOCUMENT_PREFIXES = "SSN: |social security no. |DNI |passport "
_NON_PII_PREFIXES = (
    "order |Order no. |ISBN |tracking number |invoice |serial: |SKU |ref. |Bestellung "
)

# Each template is (PII type, prefixes, value formats, suffixes). An empty type marks a negative example.
# Alternatives are pipe-delimited.
_TEMPLATES = (
    (
        "email",
        _NEUTRAL_PREFIXES,
        "~~~~ [at] ~~~~~ [dot] org|~~~.~~~~(at)~~~~~.de|~~#[at]~~.fr",
        "",
    ),
    (
        "ip",
        f"{_NEUTRAL_PREFIXES}|host |from ",
        "2001:&&&::&&&&:%|2&&&:&&&&:&&&:&&&&:&&&&:&&&:&&&&:&&#&",
        "",
    ),
    (
        "card",
        f"{_NEUTRAL_PREFIXES}|card |Visa: |Karte ",
        f"%{'#' * 15}|%### #### #### ####",
        "",
    ),
    (
        "card",
        f"{_NEUTRAL_PREFIXES}|card no. ",
        f"{'#' * 16}|%###-####-####-####|3### ###### #####",
        "",
    ),
    (
        "phone",
        f"{_NEUTRAL_PREFIXES}|call |Tel. ",
        "(%##) ###-####|%##-###-####|%##.###.####",
        "",
    ),
    (
        "phone",
        f"{_NEUTRAL_PREFIXES}|Tél : |fax ",
        "0% ## ## ## ##|0%## ### ####|0%#/#######|0%## #######",
        "",
    ),
    (
        "phone",
        "call |Tel. |phone: |móvil ",
        "%#########|%##-####|%## ### ###|+%# ### ###",
        "",
    ),
    ("card", _NUMERIC_PREFIXES, f"%{'#' * 15}", _NUMERIC_SUFFIXES),
    (
        "phone",
        _NEUTRAL_PREFIXES,
        "+% (###) ###-####|+%# %# #### ####|+%-%##-###-####",
        " %#######| 19####",
    ),
    ("identity", f"{_NEUTRAL_PREFIXES}|SSN |CPF ", "%##-##-####|###.###.###-##", ""),
    ("identity", _ID_DOCUMENT_PREFIXES, "#########|### ## ####|########^", ""),
    (
        "iban",
        f"{_NEUTRAL_PREFIXES}|IBAN ",
        f"^^##{' ####' * 4} ##|^^{'#' * 22}|^^## ^^^^{' ####' * 3} ##",
        "",
    ),
    (
        "birthday",
        "born |born on |DOB: |date of birth |geboren am |née le |nacido el ",
        _DATES,
        "",
    ),
    (
        "address",
        f"{_NEUTRAL_PREFIXES}|lives at ",
        "%# ^~~~~ Street|%### ^~~ ^~~~~~ Ave|% ^~~~~~~ Road",
        "",
    ),
    (
        "secret",
        'token = "|API_KEY=|password: |Bearer |secret "|TOKEN = "',
        _HASHES,
        '|"',
    ),
    (
        "secret",
        f'{_NEUTRAL_PREFIXES}|key: |token = "',
        f"{'*' * 39}#|~~_#{'*' * 24}|{'*' * 21}#==",
        '|"',
    ),
    (
        "",
        _NEUTRAL_PREFIXES,
        "%#|%##|%###|%####|%#####|%#######|%########|%#########|%############",
        "",
    ),
    ("", f"{_NEUTRAL_PREFIXES}|pages |from ", _RANGES, ""),
    (
        "",
        f"{_NEUTRAL_PREFIXES}|$|total ",
        "%# ### ###|%.###.###.###|%##.##|0.################|%#.######",
        "",
    ),
    (
        "",
        _NEUTRAL_PREFIXES,
        "%## ### ###|% 000 000 000 000|%000000000000000|%##-####",
        " km| people| EUR",
    ),
    (
        "",
        _NEUTRAL_PREFIXES,
        "% % % % % % % % % % % %|%# %# %# %# %#|%## %# %### % %##|%.# %.# %#.#",
        "",
    ),
    (
        "",
        _NON_PII_PREFIXES,
        f"978-%-###-#####-#|{'#' * 16}|%##-#######-#######|%#########|#########",
        "",
    ),
    (
        "",
        _NON_PII_PREFIXES,
        f"%###-####-####-####|%##-###-####|########^|^^{'#' * 10}|1Z{'!' * 18}",
        "",
    ),
    (
        "",
        f"{_NEUTRAL_PREFIXES}|on |updated |am |from ",
        f"{_DATES}|20%#-0%-1# 1#:3#:0#|1#:2#:4#",
        "",
    ),
    (
        "",
        f"{_NEUTRAL_PREFIXES}|version |build |v",
        "%.#.##|%#.0.%###.###|%#.#.%####.####|+%.##|+%# ###",
        "",
    ),
    ("", f"{_NEUTRAL_PREFIXES}|commit |sha256: |checksum |/", f"{_HASHES}|{_UUID}", ""),
    (
        "",
        f"{_NEUTRAL_PREFIXES}|/|key ",
        f"{'~' * 22}|^{'~' * 26}|{'^' * 21}|~~~~-~~~~~~-~~-~~~~~-20##",
        "",
    ),
    ("", f"{_NEUTRAL_PREFIXES}|/", f"{_IDENTIFIERS}|{'-' * 30}|{'_' * 24}", ""),
)
_FILLERS = "|~~~ ~~~~~ |^~~~ ~~ ~~~~~~, ~~~ |~~~~~~~~. ^~ |in 20## ~~~~ "
_ENDINGS = "|.|, ~~~~| ~~~~~ ~~~|. ^~~~|) ~~~~"


def _to_sql_literals(values) -> str:
    return ", ".join(f"'{value}'" for value in values)


def _choose_by_hash(options_expr: str, seed: int) -> str:
    choices_expr = f"split({options_expr}, '[|]')"
    return f"{choices_expr}[int(pmod(xxhash64(id, {seed}), size({choices_expr})))]"


def _fill_template(formats_expr: str, seed: int) -> str:
    alphabet = f"map({_to_sql_literals(part for entry in _ALPHABETS.items() for part in entry)})[sign]"
    sampled_char = f"substring({alphabet}, int(pmod(xxhash64(id, {seed}, n), length({alphabet}))) + 1, 1)"
    format_chars = f"split({_choose_by_hash(formats_expr, seed)}, '')"
    return f"array_join(transform({format_chars}, (sign, n) -> coalesce({sampled_char}, sign)), '')"


def generate_synthetic_examples(
    spark: SparkSession, num_examples: int = NUM_EXAMPLES, first: int = 0
) -> DataFrame:
    """Generate rows of ``text`` with labelled PII ``spans``. About half are hard negatives.

    Examples are deterministic by id, starting at ``first``. Use a disjoint id range for a held-out set.
    """
    template_arrays = ", ".join(
        f"array({_to_sql_literals(template)})" for template in _TEMPLATES
    )
    span_struct = "named_struct('kind', kind, 'start', length(lead), 'end', length(lead || value))"
    spans_expr = f"if(kind = '', array(), array({span_struct})) AS spans"
    return (
        spark.range(first, first + num_examples)
        .selectExpr(
            "id", f"array({template_arrays})[int(id % {len(_TEMPLATES)})] AS template"
        )
        .selectExpr(
            "template[0] AS kind",
            f"{_fill_template(_to_sql_literals([_FILLERS]), 0)} || {_fill_template('template[1]', 1)} AS lead",
            f"{_fill_template('template[2]', 2)} AS value",
            f"{_fill_template('template[3]', 3)} || {_fill_template(_to_sql_literals([_ENDINGS]), 4)} AS ending",
        )
        .selectExpr("lead || value || ending AS text", spans_expr)
    )
