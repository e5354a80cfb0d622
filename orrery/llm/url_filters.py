"""Allow or block URLs, using an inverted token index to limit the rules checked for each URL.

Each rule has a ``kind``, a ``rule`` string and a ``verdict``. There are two kinds:

``site``
    ``example.com/en/`` matches that host and its subdomains when the path starts with ``/en/``.
``pattern``
    Matches anywhere in the host, path and query, ignoring ASCII case. ``*`` matches any text,
    and ``^`` matches the start, the end, or any character other than an ASCII letter or digit.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    inline,
    length,
    lit,
    min_by,
    octet_length,
    regexp_extract,
    regexp_instr,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    substring_index,
    translate,
    when,
)

from orrery.llm.joins import SkewJoinSide
from orrery.llm.tables import cast_id, coalesce_to_empty, read_corpus_table
from orrery.sources.folders import written

SITE_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
# Gambling, adult, drug, spam and advertising sites, and pages with no prose content.
BLOCKED_PATTERNS = """
    ^casino^ ^poker^ ^betting^ ^free^bets^ ^adult^ ^porn^ ^xxx^ ^viagra^ ^cheap^pills^
    ^spam^ ^ads^ ^adserver^ /wp-admin/ /wp-login.php /cart^ /checkout^ /login^ ^replytocom=
    /calendar/*^month=
""".split()

_NOT_TOKEN = "[^a-zA-Z0-9]"
_SEPARATOR = rf"(?:{_NOT_TOKEN}|\A|\z)"
# Rules without a literal token are indexed under the empty token, which is added to every URL.
_CATCH_ALL_TOKEN = ""


def default_rules(spark: SparkSession) -> DataFrame:
    rules = [["site", rule, verdict] for rule, verdict in SITE_RULES.items()]
    rules += [["pattern", pattern, "block"] for pattern in BLOCKED_PATTERNS]
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    return (
        spark.range(1, numPartitions=1)
        .select(inline(rows))
        .toDF("kind", "rule", "verdict")
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _parts(pages: DataFrame) -> DataFrame:
    """Parse URLs into ``host``, ``path`` and the ``address`` (host + path + query) rules match."""
    host, path, query = (
        regexp_extract(coalesce_to_empty("url"), "://([^/?#]*)([^?#]*)([^#]*)", group)
        for group in (1, 2, 3)
    )
    parsed_df = pages.select(
        cast_id("page_id"),
        _ascii_lower(host).alias("host"),
        path.alias("path"),
        query.alias("query"),
    )
    return parsed_df.withColumn("address", concat("host", "path", "query")).drop(
        "query"
    )


def _extract_url_tokens(text: Column) -> Column:
    return array_except(split(_ascii_lower(text), _NOT_TOKEN), array(lit("")))


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Compile each rule to a ``regex`` and the complete ``tokens`` any matching address contains."""
    rule = col("rule")
    is_site = col("kind") == "site"

    def escape_regex(text: Column, exclude: str = "") -> Column:
        return regexp_replace(text, rf"[\p{{Punct}}&&[^ {exclude}]]", r"\\$0")

    host = _ascii_lower(substring_index(rule, "/", 1))
    path = substr(rule, length(host) + 1)
    site_regex = concat(
        lit(r"\A(?:[^/?]*\.)?"),
        escape_regex(host),
        lit("(?![^/?])"),
        escape_regex(path),
    )
    wildcard_regex = replace(escape_regex(rule, exclude="*^"), lit("*"), lit(".*?"))
    pattern_regex = concat(
        lit("(?is)"), replace(wildcard_regex, lit("^"), lit(_SEPARATOR))
    )
    # Skip text next to a wildcard or an unanchored end, as it may match only part of a URL token.
    padded_rule = concat(when(is_site, "").otherwise("*"), rule, lit("*"))
    literals = regexp_replace(padded_rule, r"[a-zA-Z0-9]*\*[a-zA-Z0-9]*", "*")
    is_valid = col("kind").isin("site", "pattern") & col("verdict").isin(
        "allow", "block"
    )
    return rules.filter(is_valid & (rule != "")).select(
        struct(
            is_site.alias("is_site"), length(rule).alias("length"), "verdict", rule
        ).alias("match"),
        when(is_site, site_regex).otherwise(pattern_regex).alias("regex"),
        _extract_url_tokens(literals).alias("tokens"),
    )


def index_rules(rules: DataFrame, pages: DataFrame) -> DataFrame:
    """Index each rule's ``match`` and ``regex`` by its least frequent ``token`` in ``pages``."""
    rule_tokens_df = _compile_rules(rules).select(
        "match", "regex", explode_outer("tokens").alias("token")
    )
    distinct_tokens = SkewJoinSide(
        rule_tokens_df.select("token").distinct(), octet_length("token") + 64
    )
    page_tokens_df = _parts(pages).select(
        "page_id", explode(_extract_url_tokens(col("address"))).alias("token")
    )
    counts_df = (
        distinct_tokens.join(page_tokens_df, ["token"], ["page_id"], "left_semi")
        .groupBy("token")
        .count()
    )
    rarest_token = min_by("token", struct(coalesce("count", lit(0)), "token"))
    return (
        rule_tokens_df.join(counts_df, "token", "left")
        .groupBy("match", "regex")
        .agg(coalesce(rarest_token, lit(_CATCH_ALL_TOKEN)).alias("token"))
    )


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, default_verdict: str = "allow"
) -> DataFrame:
    """Allow or block each page's URL according to the highest-priority matching rule.

    The output columns are ``page_id``, ``host``, ``path``, the matched site ``rule`` or
    ``pattern``, and ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path
    follows it up to ``?`` or ``#``. Site rules take precedence over patterns. Within a kind, the
    longest rule wins; ties go to ``block``, then to the lexicographically last rule. Unmatched
    URLs get ``default_verdict``. Rules with a null, empty or unknown field value are ignored.

    A URL that is null or lacks ``://`` has an empty host and path. Long URLs are not truncated.
    Rows are deduplicated by id (including null), host, path and query. Other columns are ignored,
    and empty input produces no rows.
    """
    rule_index = SkewJoinSide(
        written(index_rules(rules, pages)), 3 * octet_length("regex") + 128
    )
    tokens = array_append(_extract_url_tokens(col("address")), _CATCH_ALL_TOKEN)
    page_tokens_df = _parts(pages).withColumn("token", explode(tokens))
    candidates_df = rule_index.join(
        page_tokens_df, ["token"], ["page_id", "address"], "left"
    )
    matched_rule = when(regexp_instr("address", col("regex")) > 0, col("match"))
    return (
        candidates_df.filter(
            col("regex").isNotNull() | (col("token") == _CATCH_ALL_TOKEN)
        )
        .groupBy("page_id", "host", "path", "address")
        .agg(F.max(matched_rule).alias("best"))
        .select(
            "page_id",
            "host",
            "path",
            when(col("best.is_site"), col("best.rule")).alias("rule"),
            coalesce("best.verdict", lit(default_verdict)).alias("verdict"),
            when(~col("best.is_site"), col("best.rule")).alias("pattern"),
        )
    )


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the verdict and matched rule for each page's URL under the default rules."""
    return evaluate_urls(
        read_corpus_table(spark, folder, "pages"), default_rules(spark)
    )
