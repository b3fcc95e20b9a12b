-- The swipe log with the time of each row, if that reads back as exactly the text it came from.
WITH attempted AS (SELECT *, try_cast(event_time AS TIMESTAMP) AS attempt FROM swipe_log)
SELECT * EXCLUDE (attempt),
       CASE WHEN year(attempt) BETWEEN 1 AND 9999
             AND replace(date_trunc('second', attempt)::VARCHAR, ' ', 'T') = event_time
            THEN attempt END AS swiped_at
FROM attempted
