SELECT event_id, badge_id, person_type, swiped_at AS event_time, event_type,
       CASE WHEN badge_id IS NULL THEN 'no_badge'
            WHEN swiped_at IS NULL THEN 'bad_time'
            WHEN event_type NOT IN ('IN', 'OUT') THEN 'bad_type'
            ELSE 'accepted' END AS status
FROM ${timed_log}
