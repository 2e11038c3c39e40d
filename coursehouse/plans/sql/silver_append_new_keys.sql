-- Silver payments with the unseen ids of the delivery added.
-- uses: silver_payments, bronze_payments
SELECT *, 'stored' AS origin FROM silver_payments
UNION ALL
SELECT
    payment_id, student_id, course_id, coalesce(amount, 0), coalesce(currency, 'USD'), status,
    'delivery'
FROM bronze_payments ANTI JOIN silver_payments USING (payment_id)
WHERE payment_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY line_id) = 1
