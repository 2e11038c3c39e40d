-- Enrollments and mean progress per course that has any.
-- uses: silver_courses, silver_enrollments
SELECT course_id, course_title, count(*) AS total_enrollments, avg(progress_percent) AS avg_progress
FROM silver_enrollments JOIN silver_courses USING (course_id)
GROUP BY ALL
