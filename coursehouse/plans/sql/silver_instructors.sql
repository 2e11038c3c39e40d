-- The first row of each instructor_id, with the defaults filled in.
-- uses: arrived_instructors
SELECT
    instructor_id,
    coalesce(name, 'Unknown') AS name,
    coalesce(expertise_area, 'General') AS expertise_area,
    coalesce(rating, 0) AS rating
FROM arrived_instructors
WHERE instructor_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY instructor_id ORDER BY src_seq) = 1
