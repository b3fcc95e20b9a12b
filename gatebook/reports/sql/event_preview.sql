SELECT * FROM swipe_log ORDER BY event_id LIMIT 5
