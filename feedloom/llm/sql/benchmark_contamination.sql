WITH texts AS (
    SELECT doc_id, NULL::VARCHAR AS item_id, true AS is_document, text FROM documents
    UNION ALL SELECT NULL, item_id::VARCHAR, false, text FROM benchmark
), split AS (
    SELECT doc_id, item_id, is_document, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), passages AS (
    SELECT DISTINCT item_id, size, array_to_string(words[start : start + size - 1], ' ') AS passage
    FROM (
        SELECT *, least(len(words), 10) AS size, unnest(range(1, len(words) - size + 2)) AS start
        FROM split WHERE NOT is_document AND len(words) > 0)
), following AS (
    SELECT doc_id, start, list(word) OVER (
        PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start
        FROM split WHERE is_document)
), runs AS (
    SELECT doc_id, start, size, array_to_string(words[1 : size], ' ') AS passage
    FROM following JOIN (SELECT DISTINCT size FROM passages) ON size <= len(words)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(start, start + size)) AS word
        FROM runs JOIN passages USING (size, passage))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id) WHERE is_document
