-- Every raw payment row in the bucket that explains its fate.
-- uses: arrived_payments, silver_courses
WITH sorted AS (
    SELECT
        coalesce(currency, 'USD') AS currency,
        coalesce(amount, 0) AS amount,
        CASE
            WHEN payment_id IS NULL THEN 'null_id'
            WHEN row_number() OVER (PARTITION BY payment_id ORDER BY src_seq) > 1 THEN 'duplicate'
            WHEN status IS DISTINCT FROM 'completed' THEN 'not_completed'
            WHEN course_id IN (SELECT course_id FROM silver_courses) THEN 'reported'
            ELSE 'unknown_course'
        END AS bucket
    FROM arrived_payments
)
SELECT currency, bucket, count(*) AS payment_rows, sum(amount) AS total_amount
FROM sorted
GROUP BY ALL
