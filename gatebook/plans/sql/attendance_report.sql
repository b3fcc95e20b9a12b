SELECT 'monthly' AS section, year, month, NULL::VARCHAR AS label, hours AS total_hours
FROM ${monthly_trend}
UNION ALL SELECT 'subject', year, month, subject, total_hours FROM ${subject_monthly_trend}
UNION ALL
SELECT 'top_teachers', year, month, teacher_name, total_hours FROM ${top_five_teacher_trend}
UNION ALL SELECT 'role', NULL, NULL, person_type, total_hours FROM ${student_vs_teacher}
UNION ALL SELECT 'top_students', NULL, NULL, student_name, total_hours FROM ${top_students}
