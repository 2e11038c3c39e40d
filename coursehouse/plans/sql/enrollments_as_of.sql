-- Each enrollment against all raw rows of its student, and against all of its course.
-- uses: silver_enrollments, arrived_students, arrived_courses
WITH plans AS (
    SELECT
        enrollment_id,
        CASE
            WHEN src_seq IS NULL THEN 'unknown'
            WHEN extract_date <= enrollment_date THEN 'as_of'
            ELSE 'first'
        END AS student_match,
        if(src_seq IS NULL, NULL, coalesce(subscription_type, 'free')) AS subscription_type
    FROM silver_enrollments LEFT JOIN arrived_students USING (student_id)
    QUALIFY row_number() OVER (
        PARTITION BY enrollment_id
        ORDER BY if(student_match = 'as_of', (extract_date, src_seq), NULL) DESC NULLS LAST, src_seq
    ) = 1
),
prices AS (
    SELECT
        enrollment_id,
        CASE
            WHEN src_seq IS NULL THEN 'unknown'
            WHEN extract_date <= enrollment_date THEN 'as_of'
            ELSE 'first'
        END AS course_match,
        if(src_seq IS NULL, NULL, coalesce(price, 0)) AS price
    FROM silver_enrollments LEFT JOIN arrived_courses USING (course_id)
    QUALIFY row_number() OVER (
        PARTITION BY enrollment_id
        ORDER BY if(course_match = 'as_of', (extract_date, src_seq), NULL) DESC NULLS LAST, src_seq
    ) = 1
)
SELECT
    enrollment_id, student_id, course_id, enrollment_date,
    student_match, subscription_type, course_match, price
FROM silver_enrollments JOIN plans USING (enrollment_id) JOIN prices USING (enrollment_id)
