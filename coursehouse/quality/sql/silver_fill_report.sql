-- Per filled column, the number of fills and the mean without and with them.
-- uses: arrived_cells, declared_columns
WITH filled AS (
    SELECT entity, unnest(names) AS column_name FROM (VALUES
        ('students', ['name', 'age', 'gender', 'country', 'subscription_type']),
        ('instructors', ['name', 'expertise_area', 'rating']),
        ('courses', ['category', 'difficulty_level', 'duration_hours', 'price']),
        ('enrollments', ['status', 'progress_percent']),
        ('activity', ['video_watched_min', 'quiz_score', 'assignment_score']),
        ('payments', ['amount', 'currency'])
    ) AS lists(entity, names)
),
cells AS (
    SELECT *, CASE WHEN kind <> 'VARCHAR' THEN coalesce(value, '0')::DOUBLE END AS number
    FROM filled
    JOIN declared_columns USING (entity, column_name)
    LEFT JOIN (FROM arrived_cells WHERE kept) USING (entity, column_name)
)
SELECT
    entity,
    column_name,
    count(row_id) AS total_rows,
    count(row_id) - count(value) AS filled_rows,
    avg(number) FILTER (value IS NOT NULL) AS mean_before,
    avg(number) FILTER (row_id IS NOT NULL) AS mean_after
FROM cells
GROUP BY ALL
