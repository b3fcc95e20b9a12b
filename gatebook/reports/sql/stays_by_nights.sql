SELECT (out_time::DATE - in_time::DATE)::INTEGER AS nights,
       count(*) AS sessions, sum(micros) / 3.6e9 AS total_hours
FROM ${complete_sessions}
GROUP BY nights
