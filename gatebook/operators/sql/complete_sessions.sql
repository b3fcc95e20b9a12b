-- The INs that an OUT follows directly.
SELECT event_id AS in_event_id, next_event_id AS out_event_id, badge_id,
       event_time AS in_time, next_event_time AS out_time,
       datediff('microsecond', event_time, next_event_time) AS micros
FROM ${paired_swipes}
WHERE event_type = 'IN' AND next_event_type = 'OUT'
