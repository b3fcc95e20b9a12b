WITH lengths (badge_id, rule, micros) AS (
    SELECT badge_id, 'strict', micros FROM ${complete_sessions}
    UNION ALL
    SELECT badge_id, 'closed', micros FROM ${closed_sessions}
    UNION ALL
    SELECT badge_id, 'loose', datediff('microsecond', event_time, next_event_time)
    FROM ${paired_swipes}
    WHERE event_type = 'IN'
    UNION ALL
    SELECT badge_id, 'span', datediff('microsecond', min(event_time) FILTER (event_type = 'IN'),
                                      max(event_time) FILTER (event_type = 'OUT'))
    FROM badge_events
    GROUP BY badge_id, event_time::DATE
)
SELECT badge_id,
       coalesce(sum(micros) FILTER (rule = 'strict'), 0) / 3.6e9 AS strict_hours,
       coalesce(sum(micros) FILTER (rule = 'closed'), 0) / 3.6e9 AS closed_hours,
       coalesce(sum(micros) FILTER (rule = 'loose'), 0) / 3.6e9 AS loose_hours,
       coalesce(sum(micros) FILTER (rule = 'span'), 0) / 3.6e9 AS span_hours
FROM lengths
GROUP BY badge_id
