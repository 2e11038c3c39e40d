-- One typed row per sound line of the delivered activity files.
-- uses: delivered_cells
SELECT
    line_id,
    CAST(max(value) FILTER (column_name = 'activity_id') AS BIGINT) AS activity_id,
    CAST(max(value) FILTER (column_name = 'student_id') AS BIGINT) AS student_id,
    CAST(max(value) FILTER (column_name = 'course_id') AS BIGINT) AS course_id,
    CAST(max(value) FILTER (column_name = 'video_watched_min') AS INTEGER) AS video_watched_min,
    CAST(max(value) FILTER (column_name = 'quiz_score') AS INTEGER) AS quiz_score,
    CAST(max(value) FILTER (column_name = 'assignment_score') AS INTEGER) AS assignment_score
FROM delivered_cells
WHERE entity = 'activity'
GROUP BY line_id
