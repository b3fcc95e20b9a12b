SELECT badge_id, event_id AS last_event_id, event_time AS last_event_time,
       event_type = 'IN' AS is_inside
FROM badge_events
WHERE event_type IN ('IN', 'OUT')
QUALIFY row_number() OVER (PARTITION BY badge_id ORDER BY event_time DESC, event_id DESC) = 1
