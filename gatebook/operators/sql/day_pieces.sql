-- The time that each complete session has on each date.
SELECT in_event_id, date_id, badge_id, out_time,
       greatest(in_time, date_id::TIMESTAMP) AS effective_in,
       least(out_time, (date_id + 1)::TIMESTAMP) AS effective_out,
       datediff('microsecond', effective_in, effective_out) AS micros
FROM ${complete_sessions}
JOIN ${event_dates} ON date_id BETWEEN in_time::DATE AND out_time::DATE
WHERE effective_in < effective_out
