SELECT dayname(full_date) AS day_name, count(*) AS badge_days, count(micros) AS measured_days,
       sum(micros) / 3.6e9 AS total_hours, total_hours / measured_days AS avg_hours
FROM ${day_spans}
GROUP BY day_name
