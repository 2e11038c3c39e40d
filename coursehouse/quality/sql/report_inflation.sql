-- Each inflated measure's total in the established report and in its exact counterpart.
-- uses: student_dashboard_fanout, student_dashboard_exact, instructor_performance
-- uses: instructor_performance_exact, dashboard_table, dashboard_table_exact
WITH totals(report, measure, established_total, exact_total) AS (
    SELECT
        'student_dashboard_fanout', 'total_paid',
        (SELECT sum(total_paid) FROM student_dashboard_fanout),
        (SELECT sum(total_paid) FROM student_dashboard_exact)
    UNION ALL
    SELECT
        'student_dashboard_fanout', 'total_video_minutes',
        (SELECT sum(total_video_minutes)::DECIMAL(38,2) FROM student_dashboard_fanout),
        (SELECT sum(total_video_minutes)::DECIMAL(38,2) FROM student_dashboard_exact)
    UNION ALL
    SELECT
        'instructor_performance', 'total_revenue',
        (SELECT sum(total_revenue) FROM instructor_performance),
        (SELECT sum(total_revenue) FROM instructor_performance_exact)
    UNION ALL
    SELECT
        'dashboard_table', 'total_revenue',
        (SELECT total_revenue FROM dashboard_table),
        (SELECT total_revenue FROM dashboard_table_exact)
)
SELECT *, established_total::DOUBLE / nullif(exact_total::DOUBLE, 0) AS factor FROM totals
