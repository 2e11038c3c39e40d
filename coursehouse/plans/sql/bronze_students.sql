-- One typed row per sound line of the delivered students files.
-- uses: delivered_cells
SELECT
    line_id,
    CAST(max(value) FILTER (column_name = 'student_id') AS BIGINT) AS student_id,
    CAST(max(value) FILTER (column_name = 'name') AS VARCHAR) AS name,
    CAST(max(value) FILTER (column_name = 'age') AS INTEGER) AS age,
    CAST(max(value) FILTER (column_name = 'gender') AS VARCHAR) AS gender,
    CAST(max(value) FILTER (column_name = 'country') AS VARCHAR) AS country,
    CAST(max(value) FILTER (column_name = 'subscription_type') AS VARCHAR) AS subscription_type
FROM delivered_cells
WHERE entity = 'students'
GROUP BY line_id
