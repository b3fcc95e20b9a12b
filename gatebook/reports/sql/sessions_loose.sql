SELECT event_id AS in_event_id, badge_id, person_type, swiped_at AS in_time,
       lead(swiped_at) OVER (PARTITION BY badge_id ORDER BY swiped_at, event_id) AS out_time,
       datediff('microsecond', in_time, out_time) / 3.6e9 AS session_hours
FROM ${timed_log}
WHERE badge_id IS NOT NULL AND swiped_at IS NOT NULL
QUALIFY event_type = 'IN' AND out_time IS NOT NULL
