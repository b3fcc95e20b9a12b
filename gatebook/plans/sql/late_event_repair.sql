WITH all_events AS ${event_append},
     earlier AS ${daily_fact},
     rebuilt AS (WITH badge_events AS (SELECT * FROM all_events) SELECT * FROM ${daily_fact})
SELECT badge_id, date_id,
       CASE WHEN earlier.total_hours IS NULL THEN 'added'
            WHEN rebuilt.total_hours IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       earlier.total_hours AS old_hours, earlier.total_sessions AS old_sessions,
       rebuilt.total_hours AS new_hours, rebuilt.total_sessions AS new_sessions
FROM earlier FULL JOIN rebuilt USING (badge_id, date_id)
WHERE old_hours IS DISTINCT FROM new_hours OR old_sessions IS DISTINCT FROM new_sessions
