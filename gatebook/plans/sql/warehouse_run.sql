SELECT row_number() OVER (ORDER BY sum(micros) DESC, name NULLS LAST)::INTEGER AS place,
       name AS student_name, sum(micros) / 3.6e9 AS total_hours
FROM ${day_pieces} JOIN students USING (badge_id)
WHERE date_id >= DATE '2026-01-01'
GROUP BY name
QUALIFY place <= 10
