SELECT row_number() OVER (ORDER BY total_hours DESC, badge_id, year, month)::INTEGER AS place,
       badge_id, year, month, total_hours
FROM ${monthly_fact}
WHERE person_type = 'student'
QUALIFY place <= 10
