-- One typed row per sound line of the delivered payments files.
-- uses: delivered_cells
SELECT
    line_id,
    CAST(max(value) FILTER (column_name = 'payment_id') AS BIGINT) AS payment_id,
    CAST(max(value) FILTER (column_name = 'student_id') AS BIGINT) AS student_id,
    CAST(max(value) FILTER (column_name = 'course_id') AS BIGINT) AS course_id,
    CAST(max(value) FILTER (column_name = 'amount') AS DECIMAL(18,2)) AS amount,
    CAST(max(value) FILTER (column_name = 'currency') AS VARCHAR) AS currency,
    CAST(max(value) FILTER (column_name = 'status') AS VARCHAR) AS status
FROM delivered_cells
WHERE entity = 'payments'
GROUP BY line_id
