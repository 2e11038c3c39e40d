-- The business as seen through known students' enrollments.
-- uses: silver_students, silver_instructors, silver_courses, silver_enrollments, silver_payments
WITH reached AS (
    SELECT course_id FROM silver_enrollments SEMI JOIN silver_students USING (student_id)
),
attended AS (
    SELECT instructor_id FROM silver_courses SEMI JOIN reached USING (course_id)
)
SELECT
    (SELECT count(*) FROM silver_students) AS total_students,
    (
        SELECT count(*) FROM silver_instructors SEMI JOIN attended USING (instructor_id)
    ) AS total_instructors,
    (SELECT count(*) FROM attended) AS total_courses,
    (SELECT count(*) FROM reached) AS total_enrollments,
    (SELECT sum(amount) FROM reached JOIN silver_payments USING (course_id)) AS total_revenue
