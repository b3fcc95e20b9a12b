-- Every IN, ending at its OUT or else at the next midnight.
SELECT event_id AS in_event_id, badge_id, event_time AS in_time,
       next_event_type IS DISTINCT FROM 'OUT' AS is_incomplete,
       if(is_incomplete, (event_time::DATE + 1)::TIMESTAMP, next_event_time) AS end_time,
       if(is_incomplete, event_time, next_event_time)::DATE AS last_date,
       datediff('microsecond', event_time, end_time) AS micros
FROM ${paired_swipes}
WHERE event_type = 'IN'
