SELECT swiped_at::DATE AS day, count(*) AS total_events FROM ${timed_log} GROUP BY ALL
