-- Every date from the earliest through the latest stored swipe.
SELECT unnest(generate_series(min(event_time)::DATE, max(event_time)::DATE, INTERVAL 1 DAY))::DATE
           AS date_id
FROM badge_events
