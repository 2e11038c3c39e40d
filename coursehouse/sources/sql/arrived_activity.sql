-- Every raw row of activity, with missing values as null.
SELECT
    activity_id,
    student_id,
    course_id,
    video_watched_min,
    quiz_score,
    assignment_score,
    src_seq,
    extract_date
FROM activity_raw
