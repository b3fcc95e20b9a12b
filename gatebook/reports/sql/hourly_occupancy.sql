WITH instants AS (SELECT date_id + to_hours(unnest(range(24))) AS instant FROM ${event_dates}),
     sessions AS (SELECT * FROM ${complete_sessions} LEFT JOIN teachers USING (badge_id))
SELECT instant, count(badge_id) - count(teacher_id) AS students_inside,
       count(teacher_id) AS teachers_inside
FROM instants LEFT JOIN sessions ON in_time <= instant AND instant < out_time
GROUP BY instant
