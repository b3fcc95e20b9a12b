-- Consecutive missed days keep the same distance between their day number and their rank.
WITH taught AS ${teaching_days},
     expected AS (
         SELECT badge_id, unnest((SELECT list(date_id) FROM taught)) AS date_id FROM students
     ),
     missed AS (
         SELECT badge_id, date_id,
                day_number - row_number() OVER (PARTITION BY badge_id ORDER BY date_id) AS streak
         FROM expected JOIN taught USING (date_id) ANTI JOIN ${arrivals} USING (badge_id, date_id)
     )
SELECT badge_id, min(date_id) AS first_day, max(date_id) AS last_day, count(*) AS days_absent,
       max(date_id) = (SELECT max(date_id) FROM taught) AS is_open
FROM missed
GROUP BY badge_id, streak
HAVING count(*) >= 5
