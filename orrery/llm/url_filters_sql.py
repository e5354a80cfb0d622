"""DuckDB SQL that computes URL verdicts by checking each URL against every default rule."""

from orrery.llm.url_filters import BLOCKED_PATTERNS, SITE_RULES

_ASCII_LOWER_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

PAGE_URL_VERDICTS = rf"""
WITH sites AS (
    SELECT *, split_part(rule, '/', 1) AS site, rule[length(site) + 1:] AS prefix
    FROM (VALUES {", ".join(map(repr, SITE_RULES.items()))}) AS listed (rule, verdict)
), patterns AS (
    SELECT pattern,
        replace(replace(regexp_escape(pattern), '\*', '.*'), '\^', '([^a-z0-9]|^|$)') AS regex
    FROM unnest({BLOCKED_PATTERNS}) AS listed (pattern)
), urls AS (
    SELECT page_id, regexp_extract(
        coalesce(url, ''), '://([^/?#]*)([^?#]*)([^#]*)', ['host', 'path', 'query']
    ) AS part
    FROM pages
), parts AS (
    SELECT DISTINCT page_id, translate(part.host, {_ASCII_LOWER_ARGS}) AS host, part.path, part.query
    FROM urls
), fitted AS (
    SELECT page_id, host, path,
        (
            SELECT max_by(rule, (length(rule), verdict, rule)) FROM sites
            WHERE ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
        ) AS rule,
        (
            SELECT max_by(pattern, (length(pattern), pattern)) FROM patterns
            WHERE regexp_matches(translate(host || path || query, {_ASCII_LOWER_ARGS}), regex, 's')
        ) AS pattern
    FROM parts
)
SELECT page_id, host, path, rule,
    coalesce(verdict, if(pattern IS NULL, 'allow', 'block')) AS verdict,
    if(rule IS NULL, pattern, NULL) AS pattern
FROM fitted LEFT JOIN sites USING (rule)
"""
