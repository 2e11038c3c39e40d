-- Enrollments per instructor name and area, also where there are none.
-- uses: silver_instructors, silver_courses, silver_enrollments
SELECT name AS instructor_name, expertise_area, count(enrollment_id) AS total_enrollments
FROM silver_instructors
LEFT JOIN (silver_courses JOIN silver_enrollments USING (course_id)) USING (instructor_id)
GROUP BY ALL
