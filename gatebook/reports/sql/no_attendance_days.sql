SELECT date_id, day_of_week, is_weekend, is_holiday
FROM ${dim_date_load}
ANTI JOIN ${closed_sessions} ON date_id BETWEEN in_time::DATE AND last_date
WHERE date_id <= (SELECT max(event_time)::DATE FROM badge_events)
