-- Enrollments per course title, also where there are none.
-- uses: silver_courses, silver_enrollments
SELECT course_title, count(enrollment_id) AS total_enrollments
FROM silver_courses LEFT JOIN silver_enrollments USING (course_id)
GROUP BY ALL
