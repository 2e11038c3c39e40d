-- Every course with the lowest course that strong overlaps chain it to.
-- uses: audience_pairs, silver_courses
WITH RECURSIVE links AS (
    SELECT unnest([course_a, course_b]) AS here, unnest([course_b, course_a]) AS there
    FROM audience_pairs
    WHERE 5 * shared_students >= in_either
        AND course_a IN (SELECT course_id FROM silver_courses)
        AND course_b IN (SELECT course_id FROM silver_courses)
),
reach(course_id, reached) AS (
    SELECT course_id, course_id FROM silver_courses
    UNION
    SELECT course_id, there FROM reach JOIN links ON reached = here
)
SELECT course_id, min(reached) AS bundle_id, count(*) OVER (PARTITION BY min(reached)) AS bundle_size
FROM reach
GROUP BY course_id
