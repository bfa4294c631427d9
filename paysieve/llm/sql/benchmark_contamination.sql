-- The words of each document that lie in a 13-word window of a benchmark item, or in all of a shorter item.
WITH worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM worded WHERE item_id IS NOT NULL AND len(words) > 0
), windows AS (
    SELECT doc_id, item_id, width, unnest(range(1, len(words) - width + 2)) AS place,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM worded, widths
), hits AS (
    SELECT doc.doc_id, item.item_id::VARCHAR AS item_id, unnest(range(doc.place, doc.place + doc.width)) AS place
    FROM windows doc JOIN windows item USING (phrase)
    WHERE doc.doc_id IS NOT NULL AND item.item_id IS NOT NULL
), totals AS (
    SELECT doc_id, count(DISTINCT place) AS hit, list_sort(list(DISTINCT item_id)) AS items FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN totals USING (doc_id)
WHERE doc_id IS NOT NULL
