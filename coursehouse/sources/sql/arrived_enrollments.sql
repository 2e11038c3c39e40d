-- Every raw row of enrollments, with missing values as null.
-- uses: missing_markers
SELECT
    enrollment_id,
    student_id,
    course_id,
    enrollment_date,
    CASE WHEN status NOT IN (FROM missing_markers) THEN status END AS status,
    progress_percent,
    src_seq,
    extract_date
FROM enrollments_raw
