-- The first row of each payment_id, with the defaults filled in.
-- uses: arrived_payments
SELECT
    payment_id,
    student_id,
    course_id,
    coalesce(amount, 0) AS amount,
    coalesce(currency, 'USD') AS currency,
    status
FROM arrived_payments
WHERE payment_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY src_seq) = 1
