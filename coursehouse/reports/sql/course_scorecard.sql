-- Every course with its instructor, enrollments, completed revenue and activity.
-- uses: silver_instructors, silver_courses, silver_enrollments, silver_activity, completed_payments
SELECT course.course_id, course_title, name AS instructor_name, enrolled.*, earned.*, studied.*
FROM silver_courses course
LEFT JOIN silver_instructors USING (instructor_id),
LATERAL (
    SELECT count(*) AS total_enrollments, avg((status = 'completed')::INTEGER) AS completion_rate
    FROM silver_enrollments WHERE course_id = course.course_id
) enrolled,
LATERAL (
    SELECT coalesce(sum(amount), 0) AS completed_revenue
    FROM completed_payments WHERE course_id = course.course_id
) earned,
LATERAL (
    SELECT
        count(DISTINCT student_id) AS active_students,
        coalesce(sum(video_watched_min), 0)::BIGINT AS total_video_minutes,
        avg(quiz_score) AS avg_quiz_score
    FROM silver_activity WHERE course_id = course.course_id
) studied
