WITH worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), starts AS (
    SELECT *, unnest(range(1, len(words) + 1)) AS start FROM worded
), windows AS (
    SELECT is_item, id, start, words[start] AS first_word, words[start:start + 12] AS terms
    FROM starts
    WHERE NOT is_item OR start = 1 OR start + 12 <= len(words)
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item_id, unnest(range(doc.start, doc.start + len(item.terms))) AS word
    FROM windows AS doc JOIN windows AS item USING (first_word)
    WHERE item.is_item AND NOT doc.is_item AND doc.terms[1:len(item.terms)] = item.terms
)
SELECT
    id AS doc_id,
    any_value(len(words)) AS n_words,
    count(DISTINCT word) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id
