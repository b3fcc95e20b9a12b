-- The inbox rows that the event table takes.
SELECT event_id, badge_id, event_time, event_type
FROM event_inbox ANTI JOIN badge_events USING (event_id)
WHERE event_id IS NOT NULL AND badge_id IS NOT NULL AND event_time IS NOT NULL
  AND (event_type IS NULL OR event_type IN ('IN', 'OUT'))
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY event_time, badge_id, event_type NULLS FIRST
) = 1
