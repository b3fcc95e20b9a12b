-- At equal times swipes come first, by id, then the INs of visits and then their OUTs.
WITH everything AS (
    SELECT row_number() OVER (ORDER BY event_id NULLS LAST, event_type) AS event_id,
           badge_id, event_time, event_type
    FROM (FROM ${event_append} UNION ALL BY NAME FROM ${visit_events})
), rebuilt AS (
    WITH badge_events AS (FROM everything),
         stays AS ${closed_sessions},
         dates AS (
             SELECT date_id FROM ${dim_date_load}
             WHERE date_id BETWEEN DATE '2026-01-04' AND DATE '2026-05-23'
         )
    FROM ${weekly_fact}
    UNION ALL
    FROM ${daily_fact_backfill} ANTI JOIN dates USING (date_id)
)
SELECT badge_id, date_id, total_hours, total_sessions FROM rebuilt
