SELECT if(teacher_id IS NULL, 'Student', 'Teacher') AS person_type,
       sum(micros) / 3.6e9 AS total_hours
FROM ${day_spans} LEFT JOIN teachers USING (badge_id)
GROUP BY ALL
