-- The INs that get an estimated stay, with the real one where it is known.
SELECT in_event_id, badge_id, in_time, if(is_incomplete, NULL, micros / 3.6e9) AS actual_hours
FROM ${closed_sessions}
WHERE is_incomplete OR in_time >= DATE '2026-05-01'
