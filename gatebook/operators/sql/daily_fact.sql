-- The daily rule, over all dates.
SELECT badge_id, date_id,
       sum(micros) / 3.6e9 AS total_hours,
       count(*) AS total_sessions,
       min(effective_in) AS first_in_time,
       max(effective_out) AS last_out_time,
       total_hours / total_sessions AS avg_session_hours
FROM ${day_pieces}
GROUP BY badge_id, date_id
