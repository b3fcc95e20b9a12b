SELECT person_type, count(*) AS event_count FROM swipe_log GROUP BY ALL
