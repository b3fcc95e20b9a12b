-- The dimension's dates from its first Sunday through the Saturday of the latest swipe's week.
SELECT date_id
FROM ${dim_date_load}
WHERE date_id >= DATE '2026-01-04'
  AND date_id - day_of_week <= (SELECT max(event_time)::DATE FROM badge_events)
