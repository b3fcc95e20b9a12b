SELECT row_number() OVER (ORDER BY sum(micros) DESC NULLS LAST, badge_id)::INTEGER AS place,
       badge_id, name AS student_name, department, sum(micros) / 3.6e9 AS total_hours
FROM ${day_spans} JOIN students USING (badge_id)
GROUP BY badge_id, name, department
QUALIFY place <= 10
