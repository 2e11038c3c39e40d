-- The activity totals of known students, with their names.
-- uses: silver_students, student_activity_totals
SELECT
    student_id,
    name AS student_name,
    total_video_minutes,
    avg_quiz AS avg_quiz_score,
    avg_assignment AS avg_assignment_score
FROM student_activity_totals JOIN silver_students USING (student_id)
