SELECT row_number() OVER (
           ORDER BY sum(micros) DESC NULLS LAST, name NULLS LAST, department NULLS LAST
       )::INTEGER AS place,
       name AS teacher_name, department AS subject, sum(micros) / 3.6e9 AS total_hours
FROM ${day_spans} JOIN teachers USING (badge_id)
GROUP BY name, department
QUALIFY place <= 10
