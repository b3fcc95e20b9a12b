-- Each badge's first IN of each date.
SELECT badge_id, event_time::DATE AS date_id, min(event_time) AS arrival
FROM badge_events
WHERE event_type = 'IN'
GROUP BY ALL
