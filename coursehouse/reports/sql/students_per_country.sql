-- Students per country.
-- uses: silver_students
SELECT country, count(*) AS total_students FROM silver_students GROUP BY ALL
