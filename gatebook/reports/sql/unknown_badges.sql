SELECT badge_id, count(*) AS event_count, count(DISTINCT event_time::DATE) AS active_days,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM badge_events ANTI JOIN ${directory} USING (badge_id)
GROUP BY badge_id
