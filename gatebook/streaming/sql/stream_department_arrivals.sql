SELECT date_trunc('hour', event_time) AS hour_start, coalesce(role, 'Student') AS role, department,
       count(*) AS in_events
FROM badge_events LEFT JOIN ${directory} USING (badge_id)
WHERE event_type = 'IN'
GROUP BY ALL
