WITH stays AS ${closed_sessions},
     dates AS (SELECT DATE '2026-03-15' + range::INTEGER AS date_id FROM range(7))
SELECT * FROM ${weekly_fact}
