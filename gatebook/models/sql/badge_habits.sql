-- The habits that the attendance profiles are learned from.
SELECT badge_id, count(DISTINCT in_time::DATE) AS active_days,
       median(datediff('microsecond', date_trunc('day', in_time), in_time)) / 3.6e9 AS arrival_hour,
       median(micros) / 3.6e9 AS stay_hours
FROM ${complete_sessions}
GROUP BY badge_id
HAVING active_days >= 5
