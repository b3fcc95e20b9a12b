SELECT row_number() OVER (ORDER BY sum(micros) DESC NULLS LAST, name NULLS LAST)::INTEGER AS place,
       name AS teacher_name, sum(micros) / 3.6e9 AS total_hours
FROM ${day_spans} JOIN teachers USING (badge_id)
WHERE year = 2024 AND month = 9
GROUP BY name
QUALIFY place <= 10
