-- The delivered lines that silver takes on top of the history: the first of each unseen id.
-- uses: delivered_cells
WITH stored(entity, row_id) AS (
    SELECT 'students', student_id FROM students_raw
    UNION SELECT 'instructors', instructor_id FROM instructors_raw
    UNION SELECT 'courses', course_id FROM courses_raw
    UNION SELECT 'enrollments', enrollment_id FROM enrollments_raw
    UNION SELECT 'activity', activity_id FROM activity_raw
    UNION SELECT 'payments', payment_id FROM payments_raw
),
offered AS (
    SELECT entity, value::BIGINT AS row_id, file_path, line_id
    FROM delivered_cells
    WHERE place = 1 AND value IS NOT NULL
)
SELECT * FROM offered ANTI JOIN stored USING (entity, row_id)
QUALIFY row_number() OVER (PARTITION BY entity, row_id ORDER BY line_id) = 1
