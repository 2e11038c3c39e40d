-- What each gold table holds after two build-once steps and a refresh.
-- uses: student_payment_summary, student_activity_totals, student_dashboard_preagg
-- uses: enrollments_per_title, revenue_per_course, enrollments_per_instructor, dashboard_table
-- uses: student_activity_by_course, top_courses, revenue_by_country, yearly_enrollments
-- uses: top_instructors, course_difficulty_distribution, payments_per_course
-- uses: enrollments_per_course_id, student_activity_named, instructor_performance
-- uses: student_dashboard_fanout, top5_courses_by_revenue, age_distribution
WITH offers(offered_in, table_name, definition, row_count) AS (VALUES
    (1, 'student_payment_summary', 'student_payment_summary',
        (SELECT count(*) FROM student_payment_summary)),
    (1, 'student_activity_summary', 'student_activity_totals',
        (SELECT count(*) FROM student_activity_totals)),
    (1, 'student_dashboard', 'student_dashboard_preagg',
        (SELECT count(*) FROM student_dashboard_preagg)),
    (2, 'enrollments_per_course', 'enrollments_per_title',
        (SELECT count(*) FROM enrollments_per_title)),
    (2, 'revenue_per_course', 'revenue_per_course',
        (SELECT count(*) FROM revenue_per_course)),
    (2, 'enrollments_per_instructor', 'enrollments_per_instructor',
        (SELECT count(*) FROM enrollments_per_instructor)),
    (2, 'dashboard_table', 'dashboard_table',
        (SELECT count(*) FROM dashboard_table)),
    (2, 'student_activity_summary', 'student_activity_by_course',
        (SELECT count(*) FROM student_activity_by_course)),
    (2, 'top_courses', 'top_courses',
        (SELECT count(*) FROM top_courses)),
    (2, 'revenue_by_country', 'revenue_by_country',
        (SELECT count(*) FROM revenue_by_country)),
    (2, 'yearly_enrollments', 'yearly_enrollments',
        (SELECT count(*) FROM yearly_enrollments)),
    (2, 'top_instructors', 'top_instructors',
        (SELECT count(*) FROM top_instructors)),
    (2, 'course_difficulty_distribution', 'course_difficulty_distribution',
        (SELECT count(*) FROM course_difficulty_distribution)),
    (3, 'payments_per_course', 'payments_per_course',
        (SELECT count(*) FROM payments_per_course)),
    (3, 'enrollments_per_course', 'enrollments_per_course_id',
        (SELECT count(*) FROM enrollments_per_course_id)),
    (3, 'student_activity_summary', 'student_activity_named',
        (SELECT count(*) FROM student_activity_named)),
    (3, 'instructor_performance', 'instructor_performance',
        (SELECT count(*) FROM instructor_performance)),
    (3, 'student_dashboard', 'student_dashboard_fanout',
        (SELECT count(*) FROM student_dashboard_fanout)),
    (3, 'top5_courses_by_revenue', 'top5_courses_by_revenue',
        (SELECT count(*) FROM top5_courses_by_revenue)),
    (3, 'age_distribution', 'age_distribution',
        (SELECT count(*) FROM age_distribution))
)
SELECT
    step_no::INTEGER AS step_no,
    table_name,
    CASE
        WHEN offered_in < step_no THEN 'unchanged'
        WHEN count(*) OVER (PARTITION BY step_no, table_name) > 1 THEN 'replaced'
        ELSE 'created'
    END AS action,
    definition,
    row_count
FROM (SELECT *, unnest(generate_series(offered_in, 3)) AS step_no FROM offers)
QUALIFY row_number() OVER (
    PARTITION BY step_no, table_name ORDER BY offered_in = 3 DESC, offered_in
) = 1
