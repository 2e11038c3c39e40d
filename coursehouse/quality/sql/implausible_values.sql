-- Per measure, the kept values outside its plausible range, and the mean with and without them.
-- uses: arrived_cells
WITH ranges(entity, column_name, low, high) AS (
    VALUES
        ('students', 'age', 1, 120),
        ('instructors', 'rating', 1, 5),
        ('courses', 'duration_hours', 0, 1000),
        ('courses', 'price', 0, 100000),
        ('enrollments', 'progress_percent', 0, 100),
        ('activity', 'video_watched_min', 0, 720),
        ('activity', 'quiz_score', 0, 100),
        ('activity', 'assignment_score', 0, 100)
),
numbers AS (
    SELECT entity, column_name, try_cast(value AS DOUBLE) AS number FROM arrived_cells WHERE kept
)
SELECT
    entity,
    column_name,
    count(number) AS value_count,
    count(*) FILTER (number < low) AS too_low,
    count(*) FILTER (number > high) AS too_high,
    avg(number) AS mean_recorded,
    avg(number) FILTER (number BETWEEN low AND high) AS mean_plausible
FROM ranges LEFT JOIN numbers USING (entity, column_name)
GROUP BY ALL
