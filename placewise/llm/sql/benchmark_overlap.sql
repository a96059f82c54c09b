WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT id AS item_id, least(len(words), 10) AS size, array_to_string(words[place:place + 9], ' ') AS phrase
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS place FROM texts WHERE is_item)
    WHERE len(words) > 0
), stretches AS (
    SELECT id AS doc_id, unnest(generate_series(1, len(words) - size + 1)) AS place,
           unnest([array_to_string(words[n:n + size - 1], ' ') FOR n IN generate_series(1, len(words) - size + 1)]) AS phrase
    FROM texts JOIN (SELECT DISTINCT size FROM windows) ON NOT is_item
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT doc_id, item_id, unnest(range(place, place + size)) AS word FROM stretches JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits ON id = doc_id
WHERE NOT is_item
