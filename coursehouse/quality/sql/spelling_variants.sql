-- Category values that a more common value equals but for case and surrounding white space.
-- uses: silver_students, silver_instructors, silver_courses, silver_enrollments, silver_payments
WITH cells(entity, column_name, spelling) AS (
    SELECT 'students', 'gender', gender FROM silver_students
    UNION ALL SELECT 'students', 'country', country FROM silver_students
    UNION ALL SELECT 'students', 'subscription_type', subscription_type FROM silver_students
    UNION ALL SELECT 'instructors', 'expertise_area', expertise_area FROM silver_instructors
    UNION ALL SELECT 'courses', 'category', category FROM silver_courses
    UNION ALL SELECT 'courses', 'difficulty_level', difficulty_level FROM silver_courses
    UNION ALL SELECT 'enrollments', 'status', status FROM silver_enrollments
    UNION ALL SELECT 'payments', 'currency', currency FROM silver_payments
    UNION ALL SELECT 'payments', 'status', status FROM silver_payments
),
spellings AS (
    SELECT *, count(*) AS row_count FROM cells WHERE spelling IS NOT NULL GROUP BY ALL
)
SELECT
    entity,
    column_name,
    spelling,
    first_value(spelling) OVER (
        PARTITION BY entity, column_name, translate(
            trim(spelling, ' ' || chr(9) || chr(13) || chr(10)),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        )
        ORDER BY row_count DESC, spelling
    ) AS usual_spelling,
    row_count
FROM spellings
QUALIFY spelling <> usual_spelling
