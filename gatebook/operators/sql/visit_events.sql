-- The swipes that the visits stand for, before they get their ids.
SELECT * FROM (
    SELECT badge_id, in_time AS event_time, 'IN' AS event_type FROM visits
    UNION ALL
    SELECT badge_id, out_time, 'OUT' FROM visits
)
WHERE badge_id IS NOT NULL AND event_time IS NOT NULL
