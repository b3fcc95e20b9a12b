SELECT row_number() OVER (ORDER BY total_hours, badge_id, month)::INTEGER AS place,
       name, department AS subject, badge_id, month, total_hours
FROM ${monthly_fact} JOIN teachers USING (badge_id)
WHERE person_type = 'teacher' AND year = 2025
QUALIFY place <= 10
