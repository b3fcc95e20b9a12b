-- The exact counts that the sketches of active badges estimate.
SELECT date_id,
       count(DISTINCT badge_id) FILTER (day = date_id) AS day_badges,
       count(DISTINCT badge_id) FILTER (day > date_id - 7) AS week_badges,
       count(DISTINCT badge_id) AS month_badges
FROM ${event_dates}
LEFT JOIN (SELECT DISTINCT badge_id, event_time::DATE AS day FROM badge_events)
  ON day BETWEEN date_id - 29 AND date_id
GROUP BY date_id
