-- True totals over the silver layer.
-- uses: silver_students, silver_instructors, silver_courses, silver_enrollments, silver_payments
-- uses: completed_payments
SELECT
    (SELECT count(*) FROM silver_students) AS total_students,
    (SELECT count(*) FROM silver_instructors) AS total_instructors,
    (SELECT count(*) FROM silver_courses) AS total_courses,
    (SELECT count(*) FROM silver_enrollments) AS total_enrollments,
    (SELECT sum(amount) FROM silver_payments) AS total_revenue,
    (SELECT sum(amount) FROM completed_payments) AS completed_revenue
