WITH sessions AS ${complete_sessions}, swipes AS (
    SELECT *, event_time < max(event_time) OVER (PARTITION BY badge_id ORDER BY event_id) AS is_late
    FROM badge_events
)
SELECT swipes.badge_id, count(*) AS event_count, count(begun.in_event_id) AS sessions,
       count(*) FILTER (event_type = 'IN' AND begun.in_event_id IS NULL) AS unpaired_ins,
       count(*) FILTER (event_type = 'OUT' AND ended.out_event_id IS NULL) AS unpaired_outs,
       count(*) FILTER (event_type IS NULL OR event_type NOT IN ('IN', 'OUT')) AS untyped,
       count(*) FILTER (begun.micros = 0) AS empty_sessions,
       count(*) FILTER (begun.out_time::DATE > begun.in_time::DATE) AS overnight_sessions,
       count(*) FILTER (is_late) AS late_events
FROM swipes
LEFT JOIN sessions begun ON begun.in_event_id = event_id
LEFT JOIN sessions ended ON ended.out_event_id = event_id
GROUP BY swipes.badge_id
