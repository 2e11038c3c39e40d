-- Every raw row of students, with missing values as null.
-- uses: missing_markers
SELECT
    student_id,
    CASE WHEN name NOT IN (FROM missing_markers) THEN name END AS name,
    age,
    CASE WHEN gender NOT IN (FROM missing_markers) THEN gender END AS gender,
    CASE WHEN country NOT IN (FROM missing_markers) THEN country END AS country,
    CASE WHEN subscription_type NOT IN (FROM missing_markers) THEN subscription_type END AS subscription_type,
    src_seq,
    extract_date
FROM students_raw
