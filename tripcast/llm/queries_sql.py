"""DuckDB SQL equivalents of the corpus queries with the same names."""

from tripcast.llm.quality import RULES, QualitySettings
from tripcast.llm.quantiles import GAMMA

_RULE_VALUES_SQL = " UNION ALL ".join(
    f"""SELECT row_no, lang, source, {rule_index} AS rule_no, '{rule.name}' AS rule,
        {rule.slack}::DOUBLE AS slack, {rule.two_sided} AS two_sided,
        {rule.count} / {rule.per} AS value
    FROM measured WHERE {rule.per} > 0""" for rule_index, rule in enumerate(RULES)
)

ASSESS_QUALITY = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, lang, source, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines
    FROM documents
), places AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT row_no, place,
        word || ' ' || lead(word, 1) OVER onward || ' ' || lead(word, 2) OVER onward AS three
    FROM places WINDOW onward AS (PARTITION BY row_no ORDER BY place)
), repeats AS (
    SELECT row_no, count(DISTINCT place + step) AS n
    FROM (FROM windows QUALIFY count(three) OVER (PARTITION BY row_no, three) > 1), range(3) r(step)
    GROUP BY row_no
), measured AS MATERIALIZED (
    SELECT row_no, doc_id, lang, source, len(words) AS n_words, len(lines) AS n_lines,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words
    FROM texts LEFT JOIN repeats USING (row_no)
), rounded AS (
    SELECT *, CASE WHEN value = 0 THEN 0
        ELSE 2 * pow({GAMMA}, ceil(ln(value) / ln({GAMMA}))) / ({GAMMA} + 1) END AS estimate
    FROM ({_RULE_VALUES_SQL})
), quartered AS (
    SELECT *, CASE
        WHEN count(*) OVER own >= {QualitySettings.min_group}
            THEN quantile_disc(estimate, [0.25, 0.75]) OVER own
        WHEN count(*) OVER same_language >= {QualitySettings.min_group}
            THEN quantile_disc(estimate, [0.25, 0.75]) OVER same_language
        ELSE quantile_disc(estimate, [0.25, 0.75]) OVER (PARTITION BY rule) END AS q
    FROM rounded
    WINDOW own AS (PARTITION BY rule, lang, source), same_language AS (PARTITION BY rule, lang)
), failures AS (
    SELECT row_no, string_agg(rule, ',' ORDER BY rule_no) AS names
    FROM (SELECT *, {QualitySettings.reach} * (q[2] - q[1] + slack) AS margin FROM quartered)
    WHERE value > q[2] + margin OR (two_sided AND value < q[1] - margin)
    GROUP BY row_no
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND names IS NULL AS kept, coalesce(names, '') AS failed_rules
FROM measured LEFT JOIN failures USING (row_no)"""

_NORMALIZED_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

FIND_BENCHMARK_LEAKS = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_NORMALIZED_WORDS_SQL} AS words FROM documents
), items AS (
    SELECT coalesce(item_id::VARCHAR, '') AS item, {_NORMALIZED_WORDS_SQL} AS words,
        least(len(words), 10) AS size
    FROM benchmark
), passages AS (
    SELECT item, size,
        unnest([array_to_string(words[i:i + size - 1], ' ')
            FOR i IN range(1, len(words) - size + 2)])
            AS passage
    FROM items WHERE size > 0
), ahead AS (
    SELECT row_no, place, list(word) OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), hits AS (
    SELECT row_no, item, unnest(range(place, place + size)) AS hit
    FROM (
        SELECT row_no, place, size, array_to_string(words[1:size], ' ') AS passage
        FROM ahead, (SELECT DISTINCT size FROM passages)
    ) JOIN passages USING (size, passage)
), found AS (
    SELECT row_no, count(DISTINCT hit) AS hits, count(DISTINCT item) AS items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS names
    FROM hits GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(hits, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(names, '')) AS items_sha256, hits IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (row_no)"""
