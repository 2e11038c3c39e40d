-- The outcome of exporting the report pack once all ten of its tables are built.
-- uses: dashboard_table, payments_per_course, enrollments_per_course_id, student_activity_named
-- uses: instructor_performance, students_per_country, yearly_student_enrollments
-- uses: top5_courses_by_revenue, top_course_per_year, age_distribution
WITH sizes(table_name, row_count) AS (
    SELECT 'dashboard_table', count(*) FROM dashboard_table
    UNION ALL SELECT 'payments_per_course', count(*) FROM payments_per_course
    UNION ALL SELECT 'enrollments_per_course', count(*) FROM enrollments_per_course_id
    UNION ALL SELECT 'student_activity_summary', count(*) FROM student_activity_named
    UNION ALL SELECT 'instructor_performance', count(*) FROM instructor_performance
    UNION ALL SELECT 'students_per_country', count(*) FROM students_per_country
    UNION ALL SELECT 'yearly_student_enrollments', count(*) FROM yearly_student_enrollments
    UNION ALL SELECT 'top5_courses_by_revenue', count(*) FROM top5_courses_by_revenue
    UNION ALL SELECT 'top_course_per_year', count(*) FROM top_course_per_year
    UNION ALL SELECT 'age_distribution', count(*) FROM age_distribution
)
SELECT 'export' AS layer, table_name, if(row_count = 0, 'empty', 'exported') AS status, row_count
FROM sizes
