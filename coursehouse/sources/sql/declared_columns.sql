-- The declared columns of each entity; place 1 is the id.
SELECT * FROM (VALUES
    ('students', 1, 'student_id', 'BIGINT'),
    ('students', 2, 'name', 'VARCHAR'),
    ('students', 3, 'age', 'INTEGER'),
    ('students', 4, 'gender', 'VARCHAR'),
    ('students', 5, 'country', 'VARCHAR'),
    ('students', 6, 'subscription_type', 'VARCHAR'),
    ('instructors', 1, 'instructor_id', 'BIGINT'),
    ('instructors', 2, 'name', 'VARCHAR'),
    ('instructors', 3, 'expertise_area', 'VARCHAR'),
    ('instructors', 4, 'rating', 'DOUBLE'),
    ('courses', 1, 'course_id', 'BIGINT'),
    ('courses', 2, 'course_title', 'VARCHAR'),
    ('courses', 3, 'instructor_id', 'BIGINT'),
    ('courses', 4, 'category', 'VARCHAR'),
    ('courses', 5, 'difficulty_level', 'VARCHAR'),
    ('courses', 6, 'duration_hours', 'DOUBLE'),
    ('courses', 7, 'price', 'DECIMAL(18,2)'),
    ('enrollments', 1, 'enrollment_id', 'BIGINT'),
    ('enrollments', 2, 'student_id', 'BIGINT'),
    ('enrollments', 3, 'course_id', 'BIGINT'),
    ('enrollments', 4, 'enrollment_date', 'DATE'),
    ('enrollments', 5, 'status', 'VARCHAR'),
    ('enrollments', 6, 'progress_percent', 'INTEGER'),
    ('activity', 1, 'activity_id', 'BIGINT'),
    ('activity', 2, 'student_id', 'BIGINT'),
    ('activity', 3, 'course_id', 'BIGINT'),
    ('activity', 4, 'video_watched_min', 'INTEGER'),
    ('activity', 5, 'quiz_score', 'INTEGER'),
    ('activity', 6, 'assignment_score', 'INTEGER'),
    ('payments', 1, 'payment_id', 'BIGINT'),
    ('payments', 2, 'student_id', 'BIGINT'),
    ('payments', 3, 'course_id', 'BIGINT'),
    ('payments', 4, 'amount', 'DECIMAL(18,2)'),
    ('payments', 5, 'currency', 'VARCHAR'),
    ('payments', 6, 'status', 'VARCHAR')
) AS declared(entity, place, column_name, kind)
