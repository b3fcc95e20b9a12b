-- The outcome that the risk of low attendance predicts.
SELECT badge_id, count(*) FILTER (strftime(date_id, '%Y-%m') = '2026-05') AS days_present,
       days_present < 5 AS is_low
FROM students LEFT JOIN ${arrivals} USING (badge_id)
GROUP BY badge_id
