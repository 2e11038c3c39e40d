-- One typed row per sound line of the delivered enrollments files.
-- uses: delivered_cells
SELECT
    line_id,
    CAST(max(value) FILTER (column_name = 'enrollment_id') AS BIGINT) AS enrollment_id,
    CAST(max(value) FILTER (column_name = 'student_id') AS BIGINT) AS student_id,
    CAST(max(value) FILTER (column_name = 'course_id') AS BIGINT) AS course_id,
    CAST(max(value) FILTER (column_name = 'enrollment_date') AS DATE) AS enrollment_date,
    CAST(max(value) FILTER (column_name = 'status') AS VARCHAR) AS status,
    CAST(max(value) FILTER (column_name = 'progress_percent') AS INTEGER) AS progress_percent
FROM delivered_cells
WHERE entity = 'enrollments'
GROUP BY line_id
