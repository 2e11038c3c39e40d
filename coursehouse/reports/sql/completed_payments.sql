-- The payments that count as earned.
-- uses: silver_payments
SELECT * FROM silver_payments WHERE status = 'completed'
