-- Seats whose enrollments and completed payments disagree.
-- uses: silver_courses, silver_enrollments, completed_payments
WITH seats AS (
    SELECT
        student_id,
        course_id,
        CASE
            WHEN enrolled IS NULL THEN 'not_enrolled'
            WHEN charged > enrolled THEN 'overcharged'
            WHEN charged IS NULL AND price > 0 THEN 'unpaid'
        END AS issue,
        coalesce(enrolled, 0) AS enrollments,
        coalesce(charged, 0) AS completed_payments,
        coalesce(paid, 0) AS total_paid
    FROM (SELECT student_id, course_id, count(*) AS enrolled FROM silver_enrollments GROUP BY ALL)
    FULL JOIN (
        SELECT student_id, course_id, count(*) AS charged, sum(amount) AS paid
        FROM completed_payments GROUP BY ALL
    ) USING (student_id, course_id)
    LEFT JOIN silver_courses USING (course_id)
)
FROM seats WHERE student_id IS NOT NULL AND course_id IS NOT NULL AND issue IS NOT NULL
