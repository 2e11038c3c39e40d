-- Every raw row of instructors, with missing values as null and -0.0 as 0.0.
-- uses: missing_markers
SELECT
    instructor_id,
    CASE WHEN name NOT IN (FROM missing_markers) THEN name END AS name,
    CASE WHEN expertise_area NOT IN (FROM missing_markers) THEN expertise_area END AS expertise_area,
    CASE WHEN NOT isnan(rating) THEN rating + 0.0 END AS rating,
    src_seq,
    extract_date
FROM instructors_raw
