-- The first row of each enrollment_id, with the defaults filled in.
-- uses: arrived_enrollments
SELECT
    enrollment_id,
    student_id,
    course_id,
    enrollment_date,
    coalesce(status, 'active') AS status,
    coalesce(progress_percent, 0) AS progress_percent
FROM arrived_enrollments
WHERE enrollment_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY enrollment_id ORDER BY src_seq) = 1
