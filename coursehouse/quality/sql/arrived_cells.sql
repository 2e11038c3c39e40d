-- One row per distinct raw row and declared column, with the value as text.
-- uses: arrived_students, arrived_instructors, arrived_courses
-- uses: arrived_enrollments, arrived_activity, arrived_payments
WITH cells AS (
    SELECT 'students' AS entity, * FROM (
        SELECT
            student_id AS row_id, src_seq, extract_date,
            COLUMNS(* EXCLUDE (src_seq, extract_date))::VARCHAR
        FROM arrived_students
    ) UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, src_seq, extract_date)))
    )
    UNION ALL
    SELECT 'instructors' AS entity, * FROM (
        SELECT
            instructor_id AS row_id, src_seq, extract_date,
            COLUMNS(* EXCLUDE (src_seq, extract_date))::VARCHAR
        FROM arrived_instructors
    ) UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, src_seq, extract_date)))
    )
    UNION ALL
    SELECT 'courses' AS entity, * FROM (
        SELECT
            course_id AS row_id, src_seq, extract_date,
            COLUMNS(* EXCLUDE (src_seq, extract_date))::VARCHAR
        FROM arrived_courses
    ) UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, src_seq, extract_date)))
    )
    UNION ALL
    SELECT 'enrollments' AS entity, * FROM (
        SELECT
            enrollment_id AS row_id, src_seq, extract_date,
            COLUMNS(* EXCLUDE (src_seq, extract_date))::VARCHAR
        FROM arrived_enrollments
    ) UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, src_seq, extract_date)))
    )
    UNION ALL
    SELECT 'activity' AS entity, * FROM (
        SELECT
            activity_id AS row_id, src_seq, extract_date,
            COLUMNS(* EXCLUDE (src_seq, extract_date))::VARCHAR
        FROM arrived_activity
    ) UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, src_seq, extract_date)))
    )
    UNION ALL
    SELECT 'payments' AS entity, * FROM (
        SELECT
            payment_id AS row_id, src_seq, extract_date,
            COLUMNS(* EXCLUDE (src_seq, extract_date))::VARCHAR
        FROM arrived_payments
    ) UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, src_seq, extract_date)))
    )
)
SELECT
    *,
    row_id IS NOT NULL AND src_seq = min(src_seq) OVER (PARTITION BY entity, row_id) AS kept
FROM (SELECT *, count(*) AS copies FROM cells GROUP BY ALL)
