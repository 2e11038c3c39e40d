-- Every raw row of a student that differs from the one before it, with its period of validity.
-- uses: arrived_students
WITH filled AS (
    SELECT student_id, extract_date, src_seq, {
        name: coalesce(name, 'Unknown'),
        age: coalesce(age, 0),
        gender: coalesce(gender, 'Unknown'),
        country: coalesce(country, 'Unknown'),
        subscription_type: coalesce(subscription_type, 'free')
    } AS content
    FROM arrived_students
    WHERE student_id IS NOT NULL
),
opening AS (
    FROM filled
    QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY student_id ORDER BY extract_date, src_seq)
)
SELECT
    student_id,
    (row_number() OVER versions)::INTEGER AS version_no,
    content.*,
    extract_date AS valid_from,
    lead(extract_date) OVER versions AS valid_to
FROM opening
WINDOW versions AS (PARTITION BY student_id ORDER BY extract_date, src_seq)
