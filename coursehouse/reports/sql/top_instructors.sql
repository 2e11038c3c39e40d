-- The five instructors with the most completed revenue.
-- uses: silver_instructors, silver_courses, completed_payments
WITH earned AS (
    SELECT instructor_id, sum(amount) AS total_revenue
    FROM completed_payments JOIN silver_courses USING (course_id)
    GROUP BY ALL
)
SELECT instructor_id, name AS instructor_name, total_revenue
FROM earned JOIN silver_instructors USING (instructor_id)
QUALIFY row_number() OVER (ORDER BY total_revenue DESC, instructor_id) <= 5
