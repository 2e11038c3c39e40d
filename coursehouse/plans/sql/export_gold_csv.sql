-- The figures that a lossless export of each refreshed gold table must show.
-- uses: payments_per_course, enrollments_per_course_id, student_activity_named
-- uses: instructor_performance, student_dashboard_fanout, top5_courses_by_revenue, age_distribution
WITH figures(table_name, header, row_count, control_total, text_chars) AS (
    SELECT
        'payments_per_course',
        'course_id,course_title,total_revenue,total_students',
        count(*), sum(total_revenue)::DECIMAL(38,2), sum(length(course_title))
    FROM payments_per_course
    UNION ALL
    SELECT
        'enrollments_per_course',
        'course_id,course_title,total_enrollments,avg_progress',
        count(*), sum(total_enrollments)::DECIMAL(38,2), sum(length(course_title))
    FROM enrollments_per_course_id
    UNION ALL
    SELECT
        'student_activity_summary',
        'student_id,student_name,total_video_minutes,avg_quiz_score,avg_assignment_score',
        count(*), sum(total_video_minutes)::DECIMAL(38,2), sum(length(student_name))
    FROM student_activity_named
    UNION ALL
    SELECT
        'instructor_performance',
        'instructor_id,instructor_name,total_students,total_revenue',
        count(*), sum(total_revenue)::DECIMAL(38,2), sum(length(instructor_name))
    FROM instructor_performance
    UNION ALL
    SELECT
        'student_dashboard',
        'student_id,student_name,total_paid,courses_enrolled,'
            || 'avg_quiz_score,avg_assignment_score,total_video_minutes',
        count(*), sum(total_paid)::DECIMAL(38,2), sum(length(student_name))
    FROM student_dashboard_fanout
    UNION ALL
    SELECT
        'top5_courses_by_revenue',
        'course_id,course_title,total_revenue',
        count(*), sum(total_revenue)::DECIMAL(38,2), sum(length(course_title))
    FROM top5_courses_by_revenue
    UNION ALL
    SELECT
        'age_distribution',
        'age_group,total_students',
        count(*), sum(total_students)::DECIMAL(38,2), sum(length(age_group))
    FROM age_distribution
)
SELECT
    table_name, 'exported' AS status, header, row_count,
    coalesce(control_total, 0) AS control_total,
    coalesce(text_chars, 0)::BIGINT AS text_chars
FROM figures WHERE row_count > 0
UNION ALL
SELECT table_name, 'empty', NULL, NULL, NULL, NULL FROM figures WHERE row_count = 0
