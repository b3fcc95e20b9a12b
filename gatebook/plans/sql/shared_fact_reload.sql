WITH left_by_weekly_run AS (
    SELECT * FROM ${weekly_fact_load} WHERE date_id NOT IN (DATE '2026-03-17', DATE '2026-03-21')
)
SELECT badge_id, date_id, total_hours, total_sessions FROM left_by_weekly_run
UNION ALL
SELECT badge_id, date_id, total_hours, total_sessions
FROM ${daily_fact_backfill} ANTI JOIN left_by_weekly_run USING (date_id)
