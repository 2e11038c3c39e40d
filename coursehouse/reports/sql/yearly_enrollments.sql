-- Enrollments per year.
-- uses: yearly_student_enrollments
SELECT year, total_enrollments FROM yearly_student_enrollments
