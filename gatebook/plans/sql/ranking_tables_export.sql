SELECT 'top_students' AS list_name, place, student_name AS name, department, total_hours
FROM ${top_students_department}
UNION ALL SELECT 'lowest_students', * FROM ${lowest_students}
UNION ALL SELECT 'top_teachers', * FROM ${top_teachers}
UNION ALL SELECT 'lowest_teachers', * FROM ${lowest_teachers}
