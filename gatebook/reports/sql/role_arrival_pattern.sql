WITH counted AS (
    SELECT if(teacher_id IS NULL, 'Student', 'Teacher') AS role, isodow(date_id) > 5 AS is_weekend,
           hour(arrival)::INTEGER AS arrival_hour, count(*) AS arrivals
    FROM ${arrivals} LEFT JOIN teachers USING (badge_id)
    GROUP BY ALL
)
SELECT *, arrivals / sum(arrivals) OVER (PARTITION BY role, is_weekend) AS share FROM counted
