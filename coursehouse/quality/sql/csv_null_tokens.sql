-- How often each declared column holds each marker.
-- uses: delivered_cells
SELECT entity, column_name, text AS token, count(*) AS cell_count
FROM delivered_cells
WHERE missing AND text IS NOT NULL
GROUP BY ALL
