-- Distinct students and enrollments per year.
-- uses: silver_enrollments
SELECT
    year(enrollment_date)::INTEGER AS year,
    count(DISTINCT student_id) AS total_students,
    count(*) AS total_enrollments
FROM silver_enrollments
GROUP BY ALL
