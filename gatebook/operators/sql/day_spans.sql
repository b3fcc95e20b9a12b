-- First IN to last OUT of each badge and calendar date in the swipe log.
SELECT badge_id, swiped_at::DATE AS full_date,
       year(full_date)::INTEGER AS year, month(full_date)::INTEGER AS month,
       min(swiped_at) FILTER (event_type = 'IN') AS first_in_time,
       max(swiped_at) FILTER (event_type = 'OUT') AS last_out_time,
       datediff('microsecond', first_in_time, last_out_time) AS micros
FROM ${timed_log}
WHERE badge_id IS NOT NULL AND year(swiped_at) IN (2024, 2025)
GROUP BY badge_id, full_date
