SELECT * FROM ${daily_fact} WHERE date_id = DATE '2026-03-17'
