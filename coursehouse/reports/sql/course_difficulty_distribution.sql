-- Courses per difficulty level.
-- uses: silver_courses
SELECT difficulty_level, count(*) AS total_courses FROM silver_courses GROUP BY ALL
