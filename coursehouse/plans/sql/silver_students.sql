-- The first row of each student_id, with the defaults filled in.
-- uses: arrived_students
SELECT
    student_id,
    coalesce(name, 'Unknown') AS name,
    coalesce(age, 0) AS age,
    coalesce(gender, 'Unknown') AS gender,
    coalesce(country, 'Unknown') AS country,
    coalesce(subscription_type, 'free') AS subscription_type
FROM arrived_students
WHERE student_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY src_seq) = 1
