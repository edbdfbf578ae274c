"""DuckDB queries for the corpus reports that can be expressed in plain SQL."""

CONTAMINATION = r"""
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
),
split AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
placed AS (
    SELECT side, id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS position
    FROM split
),
runs AS (
    SELECT side, id, n_words, position, list(word) OVER (
        PARTITION BY side, id ORDER BY position ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM placed
),
windows AS (
    SELECT id AS item_id, run, len(run) AS length FROM runs
    WHERE side = 'item' AND len(run) = least(n_words, 13)
),
passages AS (
    SELECT id AS doc_id, position, run[1:length] AS run
    FROM runs JOIN (SELECT DISTINCT length FROM windows) ON length <= len(run)
    WHERE side = 'document'
),
hits AS (
    SELECT doc_id, item_id, position + unnest(range(length)) AS position
    FROM passages JOIN windows USING (run)
),
found AS (
    SELECT doc_id, count(DISTINCT position) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS items
    FROM hits GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       coalesce(20 * found.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN found ON id = found.doc_id
WHERE side = 'document'
"""
