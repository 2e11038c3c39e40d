-- Course pairs with the overlap of their audiences.
-- uses: audience_pairs
SELECT course_a, course_b, shared_students, shared_students / in_either AS overlap
FROM audience_pairs
