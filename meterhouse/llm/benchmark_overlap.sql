WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents
        UNION ALL SELECT item_id, true, text FROM benchmark)),
items AS (SELECT id, words, least(len(words), 10) AS size FROM texts WHERE is_item AND len(words) > 0),
windows AS (
    SELECT DISTINCT id::VARCHAR AS item_id, size,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM items),
passages AS (
    SELECT row_no, size, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT size FROM items) WHERE NOT is_item),
hit_words AS (
    SELECT row_no, item_id, unnest(range(start, start + size)) AS word_no
    FROM passages JOIN windows USING (size, phrase))
SELECT id AS doc_id, len(words) AS n_words, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(word_no) > 0 AS contaminated
FROM texts LEFT JOIN hit_words USING (row_no)
WHERE NOT is_item
GROUP BY row_no, id, len(words)
