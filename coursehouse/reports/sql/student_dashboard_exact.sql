-- Every student with true totals.
-- uses: silver_students, silver_enrollments, student_dashboard_preagg
SELECT
    student_id,
    name AS student_name,
    total_paid,
    (
        SELECT count(DISTINCT course_id) FROM silver_enrollments taken
        WHERE taken.student_id = student.student_id
    ) AS courses_enrolled,
    avg_quiz AS avg_quiz_score,
    avg_assignment AS avg_assignment_score,
    total_video_minutes
FROM silver_students student JOIN student_dashboard_preagg USING (student_id)
