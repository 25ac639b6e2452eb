"""DuckDB reference queries for testing the operators whose results can be expressed in SQL."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WHITESPACE_SPLIT_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
windows AS (
    SELECT item_id::VARCHAR AS item, least(len(words), 10) AS size,
           unnest([array_to_string(words[n : n + 9], ' ')
                   FOR n IN generate_series(1, greatest(len(words) - 9, 1))]) AS phrase
    FROM (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words FROM benchmark) WHERE len(words) > 0
),
phrases AS (
    SELECT doc_id, unnest(starts) AS start,
           unnest([array_to_string(words[n : n + size - 1], ' ') FOR n IN starts]) AS phrase
    FROM (SELECT *, generate_series(1, len(words) - size + 1) AS starts
          FROM docs, (SELECT DISTINCT size FROM windows))
),
hits AS (
    SELECT doc_id, item, unnest(range(start, start + size)) AS word
    FROM phrases JOIN windows USING (phrase)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words"""

NEAR_DUPLICATE_COMPONENTS_SQL = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[n : n + 2], ' ')
                   FOR n IN generate_series(1, greatest(len(words) - 2, 1))]) AS shingle
    FROM (SELECT doc_id, {_WHITESPACE_SPLIT_WORDS} AS words FROM documents) WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM (FROM shingles JOIN sizes USING (doc_id)) a
    JOIN (FROM shingles JOIN sizes USING (doc_id)) b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 90 * (a.n_shingles + b.n_shingles - count(*))
),
reached(start, doc_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT start, other FROM reached JOIN links USING (doc_id)
)
SELECT start AS doc_id, n_shingles, min(reached.doc_id) AS component_id
FROM reached JOIN sizes ON sizes.doc_id = start GROUP BY start, n_shingles"""
