-- Distinct students and true revenue per instructor with a course.
-- uses: silver_instructors, silver_courses, silver_enrollments, silver_payments
WITH taught AS (
    SELECT instructor_id, count(DISTINCT student_id) AS total_students
    FROM silver_courses LEFT JOIN silver_enrollments USING (course_id)
    GROUP BY ALL
),
earned AS (
    SELECT instructor_id, sum(amount) AS total_revenue
    FROM silver_courses LEFT JOIN silver_payments USING (course_id)
    GROUP BY ALL
)
SELECT instructor_id, name AS instructor_name, total_students, total_revenue
FROM silver_instructors JOIN taught USING (instructor_id) JOIN earned USING (instructor_id)
