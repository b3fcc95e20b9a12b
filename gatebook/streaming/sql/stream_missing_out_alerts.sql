SELECT event_id AS in_event_id, badge_id, event_time AS in_time,
       (event_time::DATE + 1)::TIMESTAMP AS deadline,
       if(next_event_id IS NULL, 'no_later_swipe', 'next_not_out') AS reason
FROM ${paired_swipes}
WHERE event_type = 'IN' AND next_event_type IS DISTINCT FROM 'OUT'
  AND deadline <= (SELECT max(event_time) FROM badge_events)
