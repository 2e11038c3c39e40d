-- The first row of each activity_id, with the defaults filled in.
-- uses: arrived_activity
SELECT
    activity_id,
    student_id,
    course_id,
    coalesce(video_watched_min, 0) AS video_watched_min,
    coalesce(quiz_score, 0) AS quiz_score,
    coalesce(assignment_score, 0) AS assignment_score
FROM arrived_activity
WHERE activity_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY src_seq) = 1
