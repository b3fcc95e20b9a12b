SELECT badge_id, year(in_time)::INTEGER AS year, month(in_time)::INTEGER AS month,
       if(teacher_id IS NULL, 'student', 'teacher') AS person_type,
       ((sum(micros) + 18000000) // 36000000) / 100 AS total_hours,
       count(*) AS session_count
FROM ${complete_sessions} LEFT JOIN teachers USING (badge_id)
GROUP BY ALL
