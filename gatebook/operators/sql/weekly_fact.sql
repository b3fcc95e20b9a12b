-- The weekly rule over two relations that the including statement provides:
-- stays (badge_id, in_time, end_time, last_date) and dates (date_id).
WITH pieces AS (
    SELECT badge_id, date_id,
           greatest(in_time, date_id::TIMESTAMP) AS starts,
           least(end_time, (date_id + 1)::TIMESTAMP) AS ends,
           datediff('microsecond', starts, ends) AS micros
    FROM stays
    JOIN dates ON date_id BETWEEN in_time::DATE AND last_date
)
SELECT badge_id, date_id,
       sum(micros) / 3.6e9 AS total_hours,
       count(*) FILTER (micros > 0) AS total_sessions,
       min(starts) AS first_in_time,
       max(ends) AS last_out_time,
       total_hours / greatest(count(*) FILTER (micros <> 0), 1) AS avg_session_hours
FROM pieces
GROUP BY badge_id, date_id
UNION ALL
SELECT 'NO_ATTENDANCE', date_id, 0, 0, NULL, NULL, 0
FROM dates ANTI JOIN pieces USING (date_id)
