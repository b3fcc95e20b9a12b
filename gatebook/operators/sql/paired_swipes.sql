-- Each stored swipe beside the one that follows it on its badge.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY badge_id ORDER BY event_time, event_id) AS n
    FROM badge_events
)
SELECT this.event_id, this.badge_id, this.event_time, this.event_type,
       later.event_id AS next_event_id,
       later.event_time AS next_event_time,
       later.event_type AS next_event_type
FROM numbered this
LEFT JOIN numbered later ON later.badge_id = this.badge_id AND later.n = this.n + 1
