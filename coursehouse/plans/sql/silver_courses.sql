-- The first row of each course_id, with the defaults filled in.
-- uses: arrived_courses
SELECT
    course_id,
    course_title,
    instructor_id,
    coalesce(category, 'General') AS category,
    coalesce(difficulty_level, 'Beginner') AS difficulty_level,
    coalesce(duration_hours, 0) AS duration_hours,
    coalesce(price, 0) AS price
FROM arrived_courses
WHERE course_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY course_id ORDER BY src_seq) = 1
