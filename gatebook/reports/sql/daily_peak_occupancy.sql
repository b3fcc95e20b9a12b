-- One running count over all time. Each midnight is a step of zero, so that it can be the peak.
WITH steps AS (
    SELECT unnest([in_time, out_time]) AS instant, unnest([1, -1]) AS step FROM ${complete_sessions}
    UNION ALL
    SELECT date_id::TIMESTAMP, 0 FROM ${event_dates}
), levels AS (
    SELECT instant, sum(sum(step)) OVER (ORDER BY instant) AS inside FROM steps GROUP BY instant
)
SELECT instant::DATE AS date_id, inside::BIGINT AS peak_badges, instant AS peak_time
FROM levels
WHERE inside > 0
QUALIFY row_number() OVER (PARTITION BY date_id ORDER BY inside DESC, instant) = 1
