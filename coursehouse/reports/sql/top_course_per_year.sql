-- The most enrolled existing course of each year.
-- uses: silver_courses, silver_enrollments
SELECT * FROM (
    SELECT
        year(enrollment_date)::INTEGER AS year,
        course_id,
        course_title,
        count(*) AS total_enrollments
    FROM silver_enrollments JOIN silver_courses USING (course_id)
    GROUP BY ALL
)
QUALIFY row_number() OVER (PARTITION BY year ORDER BY total_enrollments DESC, course_id) = 1
