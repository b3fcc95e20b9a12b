SELECT row_number() OVER (
           ORDER BY sum(micros) NULLS FIRST, name NULLS LAST, department NULLS LAST
       )::INTEGER AS place,
       name AS student_name, department, sum(micros) / 3.6e9 AS total_hours
FROM ${day_spans} JOIN students USING (badge_id)
GROUP BY name, department
QUALIFY place <= 5
