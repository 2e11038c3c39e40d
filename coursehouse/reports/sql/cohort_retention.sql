-- Per month of first enrollment, the students who enroll in each later month.
-- uses: silver_enrollments
WITH visits AS (
    SELECT
        student_id,
        enrollment_date,
        date_trunc('month', min(enrollment_date) OVER (PARTITION BY student_id))::DATE AS cohort_month
    FROM silver_enrollments
    WHERE student_id IS NOT NULL AND enrollment_date IS NOT NULL
),
cells AS (
    SELECT
        cohort_month,
        date_diff('month', cohort_month, enrollment_date)::INTEGER AS month_offset,
        count(DISTINCT student_id) AS active_students
    FROM visits
    GROUP BY ALL
),
cohorts AS (
    SELECT cohort_month, count(DISTINCT student_id) AS cohort_size FROM visits GROUP BY ALL
)
SELECT *, active_students / cohort_size AS retention FROM cells JOIN cohorts USING (cohort_month)
