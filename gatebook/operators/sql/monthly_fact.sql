-- Loose sessions by the month they start in. A hundredth of an hour is 36 seconds.
SELECT badge_id, person_type, year(in_time)::INTEGER AS year, month(in_time)::INTEGER AS month,
       ((sum(datediff('second', in_time, out_time)) + 18) // 36) / 100 AS total_hours,
       count(*) AS session_count
FROM ${sessions_loose}
GROUP BY ALL
