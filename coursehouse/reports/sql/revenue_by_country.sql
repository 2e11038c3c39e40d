-- Completed revenue per payer's country.
-- uses: silver_students, completed_payments
SELECT country, sum(amount) AS total_revenue
FROM completed_payments JOIN silver_students USING (student_id)
GROUP BY ALL
