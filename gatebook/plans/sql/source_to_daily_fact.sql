WITH badge_events AS (
    SELECT *, row_number() OVER (ORDER BY event_time, event_type) AS event_id FROM ${visit_events}
)
SELECT * FROM ${daily_fact}
