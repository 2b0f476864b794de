WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
    )
), items AS (
    SELECT id AS item_id, words, least(len(words), 10) AS n FROM texts WHERE is_item AND len(words) > 0
), item_windows AS (
    SELECT item_id, unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS passage
    FROM items
), numbered AS (
    SELECT id AS doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts WHERE NOT is_item
), ahead AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM numbered
), document_windows AS (
    SELECT doc_id, place, n, array_to_string(words[1:n], ' ') AS passage
    FROM ahead JOIN (SELECT DISTINCT n FROM items) ON n <= len(words)
), hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS item_ids
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + n)) AS hit
        FROM document_windows JOIN item_windows USING (passage)
    )
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.doc_id IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits ON hits.doc_id = id
WHERE NOT is_item
