-- Course pairs with two or more common students, from a plain self join.
-- uses: silver_enrollments
WITH seats AS (
    SELECT *, count(*) OVER (PARTITION BY course_id) AS audience
    FROM (SELECT DISTINCT student_id, course_id FROM silver_enrollments WHERE student_id IS NOT NULL)
)
SELECT
    a.course_id AS course_a,
    b.course_id AS course_b,
    count(*) AS shared_students,
    max(a.audience + b.audience) - count(*) AS in_either
FROM seats a JOIN seats b ON a.student_id = b.student_id AND a.course_id < b.course_id
GROUP BY ALL
HAVING count(*) >= 2
