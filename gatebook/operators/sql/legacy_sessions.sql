-- Every IN under the legacy weekly rule, counting through the date of whatever swipe is next.
SELECT badge_id, event_time AS in_time,
       if(next_event_id IS NOT NULL AND coalesce(next_event_type, 'OUT') = 'OUT',
          next_event_time, (event_time::DATE + 1)::TIMESTAMP) AS end_time,
       coalesce(next_event_time, event_time)::DATE AS last_date
FROM ${paired_swipes}
WHERE event_type = 'IN'
