-- The courses whose revenue or payers the deliveries change.
-- uses: payments_per_course, delivery_to_export
SELECT
    course_id,
    later.course_title,
    if(earlier.course_id IS NULL, 'added', 'changed') AS change,
    earlier.total_revenue AS revenue_before,
    later.total_revenue AS revenue_after,
    earlier.total_students AS students_before,
    later.total_students AS students_after
FROM delivery_to_export later LEFT JOIN payments_per_course earlier USING (course_id)
WHERE revenue_before IS DISTINCT FROM revenue_after OR students_before <> students_after
