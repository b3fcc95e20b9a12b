-- Counts the visits in progress after each instant at which one starts or ends.
WITH dated AS (
    SELECT *, unnest(generate_series(in_time::DATE, out_time::DATE, INTERVAL 1 DAY)) AS midnight
    FROM visits
    WHERE badge_id IS NOT NULL AND in_time < out_time
), pieces AS (
    SELECT badge_id, midnight::DATE AS date_id,
           greatest(in_time, midnight) AS starts, least(out_time, midnight + INTERVAL 1 DAY) AS ends
    FROM dated
    WHERE starts < ends
), levels AS (
    SELECT badge_id, date_id, sum(sum(step)) OVER in_day AS in_progress,
           datediff('microsecond', instant, lead(instant) OVER in_day) AS lasts
    FROM (SELECT *, unnest([starts, ends]) AS instant, unnest([1, -1]) AS step FROM pieces)
    GROUP BY badge_id, date_id, instant
    WINDOW in_day AS (PARTITION BY badge_id, date_id ORDER BY instant)
), booked AS (
    SELECT badge_id, date_id, count(*) AS visit_count,
           sum(datediff('microsecond', starts, ends)) / 3.6e9 AS booked_hours
    FROM pieces
    GROUP BY ALL
), covered AS (
    SELECT badge_id, date_id, sum(lasts) FILTER (in_progress > 0) / 3.6e9 AS present_hours,
           count(*) FILTER (in_progress = 0) AS stretches
    FROM levels
    GROUP BY ALL
)
SELECT * FROM booked JOIN covered USING (badge_id, date_id)
