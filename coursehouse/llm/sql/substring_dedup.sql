-- Every 35-word window of every document, spelled out.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, place, words[place] AS word, place + 34 <= len(words) AS is_whole,
        array_to_string(words[place:place + 34], ' ') AS passage
    FROM (SELECT doc_id, words, generate_subscripts(words, 1) AS place FROM texts)
), judged AS (
    SELECT *, is_whole AND count(*) OVER (PARTITION BY passage) > 1 AS repeated FROM windows
), covered AS (
    SELECT doc_id, place, word,
        bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
