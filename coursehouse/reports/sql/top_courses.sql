-- The five courses with the most enrollments.
-- uses: enrollments_per_course_id
SELECT * EXCLUDE (avg_progress)
FROM enrollments_per_course_id
QUALIFY row_number() OVER (ORDER BY total_enrollments DESC, course_id) <= 5
