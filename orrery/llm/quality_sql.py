"""DuckDB SQL implementation of the document quality metrics and default rules."""

from orrery.llm.quality import STOP_WORDS

DOCUMENT_QUALITY = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, lang, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), listed AS (
    SELECT unnest(string_split('{" ".join(STOP_WORDS.values())}', ' ')) AS word
), stop_words AS (
    SELECT unnest([word, upper(word[1]) || word[2:]]) FROM listed
), windows AS (
    SELECT *, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase
    FROM (SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW onward AS (PARTITION BY row_id ORDER BY place)
), repeats AS (
    SELECT *, count(phrase) OVER (PARTITION BY row_id, phrase) > 1 AS starts_repeat FROM windows
), covered AS (
    SELECT *, bool_or(starts_repeat) OVER recent AS in_repeat FROM repeats
    WINDOW recent AS (PARTITION BY row_id ORDER BY place ROWS 2 PRECEDING)
), word_counts AS (
    SELECT row_id, count(*) FILTER (in_repeat) AS repeated,
        count(*) FILTER (word IN (FROM stop_words)) AS stops
    FROM covered GROUP BY row_id
), counts AS (
    SELECT doc_id, lang, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeated, 0) AS n_repeat_words,
        coalesce(stops, 0) AS n_stop_words,
        len(regexp_extract_all(body, '\p{{Lu}}')) AS n_capitals,
        len(regexp_extract_all(body, '[0-9]')) AS n_digits,
        len(lines) AS n_lines,
        len([l FOR l IN lines IF regexp_matches(l, '^[[:space:]]*[-*•‣◦▪][[:space:]]')])
            AS n_bullet_lines,
        len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…)[ \t\r]*$')]) AS n_ellipsis_lines
    FROM texts LEFT JOIN word_counts USING (row_id)
), judged AS (
    SELECT * EXCLUDE (lang), n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        [name FOR name IN [
            if(word_chars / n_words NOT BETWEEN 3 AND 10, 'mean_word_length', NULL),
            if(n_symbols / n_words > 0.1, 'symbols_per_word', NULL),
            if(n_stop_words / n_words < 0.04 AND lang IN {(*STOP_WORDS,)}, 'stop_word_share', NULL),
            if(n_capitals / word_chars > 0.4, 'capital_share', NULL),
            if(n_digits / word_chars > 0.4, 'digit_share', NULL),
            if(n_words / n_lines < 2, 'words_per_line', NULL),
            if(n_dup_lines / n_lines > 0.5, 'duplicate_line_share', NULL),
            if(n_bullet_lines / n_lines > 0.9, 'bullet_line_share', NULL),
            if(n_ellipsis_lines / n_lines > 0.3, 'ellipsis_line_share', NULL)
        ] IF name IS NOT NULL AND n_words > 0] AS failed_rules
    FROM counts
)
SELECT * EXCLUDE (failed_rules), NOT base_failed AND len(failed_rules) = 0 AS kept, failed_rules
FROM judged
"""
