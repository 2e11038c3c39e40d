-- One typed row per sound line of the delivered courses files.
-- uses: delivered_cells
SELECT
    line_id,
    CAST(max(value) FILTER (column_name = 'course_id') AS BIGINT) AS course_id,
    CAST(max(value) FILTER (column_name = 'course_title') AS VARCHAR) AS course_title,
    CAST(max(value) FILTER (column_name = 'instructor_id') AS BIGINT) AS instructor_id,
    CAST(max(value) FILTER (column_name = 'category') AS VARCHAR) AS category,
    CAST(max(value) FILTER (column_name = 'difficulty_level') AS VARCHAR) AS difficulty_level,
    CAST(max(value) FILTER (column_name = 'duration_hours') AS DOUBLE) AS duration_hours,
    CAST(max(value) FILTER (column_name = 'price') AS DECIMAL(18,2)) AS price
FROM delivered_cells
WHERE entity = 'courses'
GROUP BY line_id
