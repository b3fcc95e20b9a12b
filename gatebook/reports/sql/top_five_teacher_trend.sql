SELECT *
FROM ${teacher_monthly_trend}
WHERE teacher_name IN (
    SELECT name
    FROM ${day_spans} JOIN teachers USING (badge_id)
    WHERE name IS NOT NULL
    GROUP BY name
    ORDER BY coalesce(sum(micros), 0) DESC, name
    LIMIT 5
)
