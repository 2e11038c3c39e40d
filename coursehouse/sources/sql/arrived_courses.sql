-- Every raw row of courses, with missing values as null and -0.0 as 0.0.
-- uses: missing_markers
SELECT
    course_id,
    CASE WHEN course_title NOT IN (FROM missing_markers) THEN course_title END AS course_title,
    instructor_id,
    CASE WHEN category NOT IN (FROM missing_markers) THEN category END AS category,
    CASE WHEN difficulty_level NOT IN (FROM missing_markers) THEN difficulty_level END AS difficulty_level,
    CASE WHEN NOT isnan(duration_hours) THEN duration_hours + 0.0 END AS duration_hours,
    price,
    src_seq,
    extract_date
FROM courses_raw
