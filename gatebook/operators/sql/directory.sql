-- The role and details of each known badge. Whoever is in both dimensions is a teacher.
SELECT badge_id, 'Teacher' AS role, name, department, NULL::VARCHAR AS year_or_sem
FROM teachers
UNION ALL
SELECT badge_id, 'Student', name, department, year_or_sem
FROM students ANTI JOIN teachers USING (badge_id)
