-- Minutes and mean scores per known student and course title.
-- uses: silver_students, silver_courses, silver_activity
SELECT
    student_id,
    name AS student_name,
    course_title,
    sum(video_watched_min)::BIGINT AS total_minutes_watched,
    avg(quiz_score) AS avg_quiz_score,
    avg(assignment_score) AS avg_assignment_score
FROM silver_activity JOIN silver_students USING (student_id) JOIN silver_courses USING (course_id)
GROUP BY ALL
