"""Compare URL filter verdicts with a brute-force reference. All URLs are synthetic."""

import itertools
import re

import pytest

from orrery.llm import joins
from orrery.llm.url_filters import default_rules, index_rules, evaluate_urls
from tests.llm.support import make_df, in_order
from tests.support import executed_plan, values

_PAGE_SCHEMA = "page_id bigint, url string"
_RULE_SCHEMA = "kind string, rule string, verdict string"

_HOSTS = "WWW.Example.COM example.com xexample.com com a.net casino.org casinos.org É.org a.com:80"
_PATHS = [
    "",
    *"/ /en /en/a?b/es/ /EN/ /es/#/fr/ ?ads /x.com/en/ /Calendar/7?month=2".split(),
]
_URLS = [
    f"http://{host}{path}" for host, path in itertools.product(_HOSTS.split(), _PATHS)
]
_URLS += [
    None,
    "",
    "example.com/en/",
    "://",
    "a?b://c.net/fr/://d",
    "s://a.org/(a+b)\\[1]\n",
]
_URLS += ["https://a.net/fr/" + "long/" * 20_000]


def reference_url_filter(url, rules) -> tuple:
    url_match = re.search("://([^/?#]*)([^?#]*)([^#]*)", url or "")
    host, path, query = url_match.groups() if url_match else ("", "", "")
    host = host.encode().lower().decode()

    def matches_rule(kind: str, rule: str) -> bool:
        if kind == "site":
            domain, slash, path_prefix = rule.partition("/")
            return f".{host}".endswith(f".{domain}") and path.startswith(
                slash + path_prefix
            )
        regex = (
            re.escape(rule).replace(r"\*", ".*").replace(r"\^", r"([^a-z0-9]|\A|\Z)")
        )
        return bool(
            re.search(regex, host + path + query, re.IGNORECASE | re.DOTALL | re.ASCII)
        )

    ranked_rules = [(kind, len(rule), verdict, rule) for kind, rule, verdict in rules]
    matching_rules = [
        entry for entry in ranked_rules if matches_rule(entry[0], entry[3])
    ]
    kind, _, verdict, rule = max(matching_rules, default=(None, 0, "allow", None))
    rule_by_kind = {kind: rule}
    return host, path, rule_by_kind.get("site"), verdict, rule_by_kind.get("pattern")


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_indexed_lookup_matches_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rules = [
        *values(default_rules(spark)),
        ("site", "a.net/e", "block"),
        ("site", "a.net/e", "allow"),
        ("site", "xexample.com", "block"),
        ("pattern", "sinos", "block"),
        ("pattern", "/(a+b)\\[1]", "block"),
    ]
    invalid_rules = [
        ("site", None, "block"),
        ("pattern", "", "block"),
        (None, "a", "block"),
    ]
    rows = [*enumerate(_URLS), (None, _URLS[3])]
    rules_df = spark.createDataFrame(rules + invalid_rules, _RULE_SCHEMA)
    verdicts_df = evaluate_urls(make_df(spark, rows * 2, _PAGE_SCHEMA), rules_df)
    assert values(verdicts_df) == in_order(
        (page_id, *reference_url_filter(url, rules)) for page_id, url in rows
    )


def test_indexes_rule_by_least_frequent_complete_token(spark):
    pages_df = make_df(
        spark,
        [(1, "http://shop.example.com/"), (2, "http://example.com/x")],
        _PAGE_SCHEMA,
    )
    rules = [
        ("site", "shop.example.com/ca", "block"),
        ("pattern", "rare*^com^", "block"),
    ]
    index_df = index_rules(
        spark.createDataFrame([*rules, ("pattern", "ad", "block")], _RULE_SCHEMA),
        pages_df,
    )
    expected = [("ad", ""), ("rare*^com^", "com"), ("shop.example.com/ca", "shop")]
    assert values(index_df, "match.rule", "token") == expected


def test_avoids_python_udfs_and_handles_empty_tables(spark, capsys):
    pages_df = make_df(spark, [(1, "http://a.com/")], _PAGE_SCHEMA)
    rules_df = default_rules(spark)
    plan = executed_plan(evaluate_urls(pages_df, rules_df), capsys)
    assert not any(
        node in plan for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )
    assert evaluate_urls(pages_df.limit(0), rules_df).collect() == []
    assert values(evaluate_urls(pages_df, rules_df.limit(0), "block"), "verdict") == [
        ("block",)
    ]
