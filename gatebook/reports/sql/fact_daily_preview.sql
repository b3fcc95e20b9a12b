SELECT badge_id, full_date, micros / 3.6e9 AS total_hours
FROM ${day_spans}
ORDER BY badge_id, full_date
LIMIT 10
