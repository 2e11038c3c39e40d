-- Every 50-byte string of every document, spelled in hexadecimal.
WITH texts AS (
    SELECT doc_id, hex(coalesce(text, '')) AS digits, strlen(coalesce(text, '')) AS n_bytes
    FROM documents
), strings AS (
    SELECT doc_id, place, substr(digits, 2 * place + 1, 100) AS string
    FROM (SELECT doc_id, digits, unnest(range(n_bytes)) AS place FROM texts)
), judged AS (
    SELECT *, length(string) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY string) AS repeated
    FROM strings
), covered AS (
    SELECT doc_id, place, string[:2] AS byte,
        bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM judged
), edged AS (
    SELECT *, lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS follows_removed
    FROM covered
)
SELECT doc_id, n_bytes,
    count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (removed AND NOT follows_removed) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
        AS kept_sha256
FROM (SELECT doc_id, n_bytes FROM texts) LEFT JOIN edged USING (doc_id)
GROUP BY doc_id, n_bytes
