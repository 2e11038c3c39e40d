-- Every benchmark window, compared with every equally long run of a document's words.
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), places AS (
    SELECT *, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT item_id, least(len(words), 10) AS size,
        array_to_string(words[place:place + 9], ' ') AS passage
    FROM places
    WHERE item_id IS NOT NULL AND (place = 1 OR place + 9 <= len(words))
), passages AS (
    SELECT doc_id, place, size, array_to_string(words[place:place + size - 1], ' ') AS passage
    FROM places JOIN (SELECT DISTINCT size FROM windows) ON place + size - 1 <= len(words)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS word
    FROM passages JOIN windows USING (size, passage)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE doc_id IS NOT NULL)
    LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
