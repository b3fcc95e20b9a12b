SELECT * FROM ${monthly_fact} ORDER BY badge_id, year, month, person_type NULLS FIRST LIMIT 10
