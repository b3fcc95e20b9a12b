SELECT *, CASE WHEN event_id IS NULL THEN 'no_event_id'
               WHEN badge_id IS NULL THEN 'no_badge'
               WHEN event_time IS NULL THEN 'no_time'
               WHEN event_type NOT IN ('IN', 'OUT') THEN 'bad_type' END AS reason
FROM event_inbox
WHERE reason IS NOT NULL
