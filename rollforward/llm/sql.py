"""DuckDB equivalents of the text queries that can be expressed in SQL."""

WORDS_CTE = r"""
words AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
)"""

ASCII_LOWER_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

EXACT_DUPLICATE_GROUPS = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
       sha256(normal) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normal FROM documents)
WINDOW same AS (PARTITION BY normal)"""

FREQUENT_LINE_REMOVALS = rf"""
WITH numbered AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents)
), judged AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped
    FROM (SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {ASCII_LOWER_ARGS}) AS key
          FROM numbered)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE {WORDS_CTE}, sets AS MATERIALIZED (
    SELECT *, if(shingles = [], doc_id, min(doc_id) OVER (PARTITION BY shingles)) AS class_id
    FROM (SELECT doc_id, list_sort(list_distinct([
                     translate(array_to_string(words[n:n + 3], ' '), {ASCII_LOWER_ARGS})
                     FOR n IN generate_series(1, greatest(len(words) - 3, sign(len(words))))])) AS shingles
          FROM words)
), holders AS MATERIALIZED (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets WHERE doc_id = class_id
), links AS MATERIALIZED (
    SELECT a.doc_id AS near, b.doc_id AS far FROM holders a JOIN holders b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT class_id, class_id AS origin FROM sets
    UNION SELECT far, origin FROM reached JOIN links ON near = class_id AND origin < far
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, class_id
FROM sets JOIN (SELECT class_id, min(origin) AS component_id FROM reached GROUP BY class_id) USING (class_id)"""

URL_VERDICTS = f"""
WITH rules(action, rule_host, rule_path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
           ('allow', 'org', '/fr/')
), parsed AS (
    SELECT page_id, translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {ASCII_LOWER_ARGS}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(action, 'allow') AS verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""

REPEATED_PASSAGE_REMOVALS = f"""
WITH {WORDS_CTE}, numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS size FROM words
), windows AS (
    SELECT *, if(place + 49 <= size, string_agg(word, ' ') OVER onwards, NULL) AS passage FROM numbered
    WINDOW onwards AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT doc_id, word, place, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM (SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats FROM windows)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""
