"""DuckDB reference queries for the corpus results that can be expressed in plain SQL.

These brute-force implementations provide the expected results when testing the Spark jobs.
"""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), worded AS (
    SELECT side, id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 5) AS width FROM worded WHERE side = 'item' AND len(words) > 0
), shingles AS (
    SELECT DISTINCT side, id, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' ')
    )) AS shingle
    FROM worded, widths
    WHERE len(words) >= width AND (side = 'document' OR width = least(len(words), 5))
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS item_shingles
    FROM shingles
    WHERE side = 'item'
)
SELECT id AS doc_id, item_id, count(*) AS shared_shingles, item_shingles,
    count(*) / item_shingles AS containment
FROM shingles JOIN items USING (shingle)
WHERE side = 'document'
GROUP BY id, item_id, item_shingles
HAVING 5 * count(*) >= 4 * item_shingles
"""

CORE_LICENSE_NAMES_SQL = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), names (phrase, label) AS (
    VALUES (['gnu', 'general', 'public', 'license'], 'gpl'), (['apache', 'license'], 'apache'),
        (['cc', 'by'], 'cc-by'), (['mit', 'license'], 'mit')
), places AS (
    SELECT doc_id, label,
        unnest(list_filter(range(len(words)), lambda i: words[i + 1:i + len(phrase)] = phrase))
        AS place
    FROM worded JOIN names ON list_contains(words, phrase[1])
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN places USING (doc_id)
GROUP BY doc_id
"""
