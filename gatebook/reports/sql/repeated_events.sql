SELECT min(event_id) AS first_event_id, badge_id, event_time, event_type,
       count(*) AS copies, max(event_id) AS last_event_id
FROM badge_events
GROUP BY badge_id, event_time, event_type
HAVING copies > 1
