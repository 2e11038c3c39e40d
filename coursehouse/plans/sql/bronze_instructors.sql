-- One typed row per sound line of the delivered instructors files.
-- uses: delivered_cells
SELECT
    line_id,
    CAST(max(value) FILTER (column_name = 'instructor_id') AS BIGINT) AS instructor_id,
    CAST(max(value) FILTER (column_name = 'name') AS VARCHAR) AS name,
    CAST(max(value) FILTER (column_name = 'expertise_area') AS VARCHAR) AS expertise_area,
    CAST(max(value) FILTER (column_name = 'rating') AS DOUBLE) AS rating
FROM delivered_cells
WHERE entity = 'instructors'
GROUP BY line_id
