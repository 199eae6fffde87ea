WITH split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)
), sizes AS (
    SELECT DISTINCT least(len(words), 13) AS size FROM split WHERE is_item AND len(words) > 0
), passages AS (
    SELECT is_item, id, size, unnest(range(1, len(words) - size + 2)) AS start,
        unnest(list_transform(range(1, len(words) - size + 2),
            lambda i: array_to_string(words[i:i + size - 1], ' '))) AS passage
    FROM split JOIN sizes ON NOT is_item OR size = least(len(words), 13)
), hit_words AS (
    SELECT doc.id, item.id::VARCHAR AS item_id, unnest(range(doc.start, doc.start + doc.size)) AS place
    FROM passages doc JOIN passages item ON doc.passage = item.passage
    WHERE item.is_item AND NOT doc.is_item
)
SELECT id AS doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT id, len(words) AS n_words FROM split WHERE NOT is_item) LEFT JOIN hit_words USING (id)
GROUP BY id, n_words
