-- Revenue and payers per course over the history and the deliveries.
-- uses: silver_append_new_keys, silver_courses, bronze_courses
WITH catalog AS (
    SELECT course_id, course_title FROM silver_courses
    UNION ALL
    SELECT course_id, course_title FROM bronze_courses ANTI JOIN silver_courses USING (course_id)
    QUALIFY row_number() OVER (PARTITION BY course_id ORDER BY line_id) = 1
)
SELECT
    course_id,
    course_title,
    sum(amount) AS total_revenue,
    count(DISTINCT student_id) AS total_students
FROM silver_append_new_keys JOIN catalog USING (course_id)
GROUP BY ALL
