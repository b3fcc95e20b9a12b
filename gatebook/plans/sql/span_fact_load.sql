SELECT badge_id, strftime(full_date, '%Y%m%d')::INTEGER AS date_id,
       micros / 3.6e9 AS total_hours, 1::BIGINT AS total_sessions,
       first_in_time, last_out_time, total_hours AS avg_session_hours
FROM ${day_spans}
