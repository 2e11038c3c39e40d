-- Total paid and course payments per payer.
-- uses: silver_payments
SELECT student_id, sum(amount) AS total_paid, count(course_id) AS courses_enrolled
FROM silver_payments
GROUP BY ALL
