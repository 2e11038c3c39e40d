-- Mean scores and video minutes per student in activity.
-- uses: silver_activity
SELECT
    student_id,
    avg(quiz_score) AS avg_quiz,
    avg(assignment_score) AS avg_assignment,
    sum(video_watched_min)::BIGINT AS total_video_minutes
FROM silver_activity
GROUP BY ALL
