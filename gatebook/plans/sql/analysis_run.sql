WITH spans AS (
    SELECT year, month, count(*) AS badge_days, sum(micros) / 3.6e9 AS span_hours
    FROM ${day_spans}
    GROUP BY ALL
), months AS (
    SELECT year, month, sum(session_count)::BIGINT AS sessions,
           round(sum(total_hours), 2) AS session_hours
    FROM ${monthly_fact}
    GROUP BY ALL
)
SELECT year, month, coalesce(badge_days, 0) AS badge_days, span_hours,
       coalesce(sessions, 0) AS sessions, session_hours
FROM spans FULL JOIN months USING (year, month)
