-- Completed revenue per course title.
-- uses: silver_courses, completed_payments
SELECT course_title, sum(amount) AS total_revenue
FROM completed_payments JOIN silver_courses USING (course_id)
GROUP BY ALL
