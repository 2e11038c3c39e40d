-- Every raw row of payments, with missing values as null.
-- uses: missing_markers
SELECT
    payment_id,
    student_id,
    course_id,
    amount,
    CASE WHEN currency NOT IN (FROM missing_markers) THEN currency END AS currency,
    CASE WHEN status NOT IN (FROM missing_markers) THEN status END AS status,
    src_seq,
    extract_date
FROM payments_raw
