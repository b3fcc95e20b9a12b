WITH people AS (
    SELECT 'student' AS person_type, badge_id, name, department FROM students
    UNION ALL
    SELECT 'teacher', badge_id, name, department FROM teachers
), totals AS (
    SELECT person_type, department, badge_id, name, coalesce(sum(micros), 0) AS total
    FROM people LEFT JOIN ${complete_sessions} USING (badge_id)
    GROUP BY ALL
)
SELECT person_type, department, side,
       row_number() OVER (
           PARTITION BY person_type, department, side
           ORDER BY if(side = 'top', -total, total), badge_id
       )::INTEGER AS place,
       badge_id, name, total / 3.6e9 AS total_hours
FROM (SELECT *, unnest(['top', 'lowest']) AS side FROM totals)
QUALIFY place <= if(side = 'top', 10, 5)
