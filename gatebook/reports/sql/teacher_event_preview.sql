SELECT * FROM swipe_log WHERE person_type = 'teacher' ORDER BY event_id LIMIT 5
