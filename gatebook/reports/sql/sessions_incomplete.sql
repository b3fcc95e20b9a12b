SELECT in_event_id, badge_id, in_time, end_time, is_incomplete, micros / 3.6e9 AS session_hours
FROM ${closed_sessions}
