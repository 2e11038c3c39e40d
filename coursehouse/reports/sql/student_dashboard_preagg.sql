-- Every student with their two summaries.
-- uses: silver_students, student_payment_summary, student_activity_totals
SELECT *
FROM (SELECT student_id FROM silver_students)
LEFT JOIN student_payment_summary USING (student_id)
LEFT JOIN student_activity_totals USING (student_id)
