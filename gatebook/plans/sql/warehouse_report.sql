WITH fact AS (
    SELECT badge_id, year(date_id)::INTEGER AS year, month(date_id)::INTEGER AS month, micros
    FROM ${day_pieces}
    WHERE year(date_id) IN (2026, 2027)
), people AS (
    SELECT 'students' AS dimension, badge_id, name, department FROM students
    QUALIFY student_id = min(student_id) OVER (PARTITION BY badge_id)
    UNION ALL
    SELECT 'teachers', badge_id, name, department FROM teachers
    QUALIFY teacher_id = min(teacher_id) OVER (PARTITION BY badge_id)
), entries (section, year, month, label, department, micros) AS (
    SELECT 'monthly', year, month, NULL, NULL, micros FROM fact
    UNION ALL
    SELECT if(dimension = 'students', 'department', 'subject'), year, month, NULL, department, micros
    FROM fact JOIN people USING (badge_id)
    UNION ALL
    SELECT 'role', NULL, NULL,
           if(badge_id IN (SELECT badge_id FROM teachers), 'Teacher', 'Student'), NULL, micros
    FROM fact
    UNION ALL
    SELECT unnest(['top_', 'lowest_']) || dimension, NULL, NULL, name, department, micros
    FROM fact JOIN people USING (badge_id)
)
SELECT section,
       row_number() OVER (
           PARTITION BY section
           ORDER BY CASE WHEN section LIKE 'top%' THEN -sum(micros)
                         WHEN section LIKE 'lowest%' THEN sum(micros) END,
                    year, month, label NULLS LAST, department NULLS LAST
       )::INTEGER AS place,
       year, month, label, department, sum(micros) / 3.6e9 AS total_hours
FROM entries
GROUP BY section, year, month, label, department
QUALIFY CASE WHEN section LIKE 'top%' THEN place <= 10
             WHEN section LIKE 'lowest%' THEN place <= 5
             ELSE true END
