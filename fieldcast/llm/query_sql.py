"""DuckDB queries for the reports that can be expressed in SQL. They read views named after the input tables."""

CONTAMINATION_REPORT = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), worded AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT id AS item_id, least(len(words), 10) AS width,
        unnest([array_to_string(words[i : i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM worded WHERE kind = 'item' AND len(words) > 0
), phrases AS (
    SELECT id, unnest(range(1, len(words) - width + 2)) AS first_word,
        unnest([array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM worded, (SELECT DISTINCT width FROM windows) WHERE kind = 'document'
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (
        SELECT id, item_id, unnest(range(first_word, first_word + width)) AS word
        FROM phrases JOIN windows USING (phrase)
    ) GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.id IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (id) WHERE kind = 'document'
"""

SIMILARITY_COMPONENTS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2)) IF len(words) > 0
    ]) AS shingles
    FROM worded
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION SELECT other, origin FROM reached JOIN links USING (doc_id) WHERE origin < other
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, coalesce(n_links, 0) AS n_links
FROM sets
JOIN (SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
LEFT JOIN (SELECT doc_id, count(*) AS n_links FROM links GROUP BY doc_id) USING (doc_id)
"""
