SELECT event_time::DATE AS date_id, count(*) AS total_events,
       count(*) FILTER (event_type = 'IN') AS in_events,
       count(*) FILTER (event_type = 'OUT') AS out_events
FROM badge_events
GROUP BY ALL
