SELECT row_number() OVER (ORDER BY sum(micros) DESC NULLS LAST, name NULLS LAST)::INTEGER AS place,
       name AS student_name, sum(micros) / 3.6e9 AS total_hours
FROM ${day_spans} JOIN students USING (badge_id)
GROUP BY name
QUALIFY place <= 10
