SELECT department, count(DISTINCT student_id) AS student_count,
       count(DISTINCT student_id) FILTER (micros > 0) AS active_students,
       coalesce(sum(micros), 0) / 3.6e9 AS total_hours,
       total_hours / student_count AS hours_per_student
FROM students LEFT JOIN ${complete_sessions} USING (badge_id)
GROUP BY department
