-- The dashboard with its sums taken over all combinations of a student's rows.
-- uses: student_dashboard_exact, silver_students, silver_payments, silver_enrollments, silver_activity
WITH inflated AS (
    SELECT student_id, sum(amount) AS paid, sum(video_watched_min)::DECIMAL(38,0) AS minutes
    FROM silver_students
    LEFT JOIN silver_enrollments USING (student_id)
    LEFT JOIN silver_payments USING (student_id)
    LEFT JOIN silver_activity USING (student_id)
    GROUP BY ALL
)
SELECT dashboard.* REPLACE (paid AS total_paid, minutes AS total_video_minutes)
FROM student_dashboard_exact dashboard JOIN inflated USING (student_id)
