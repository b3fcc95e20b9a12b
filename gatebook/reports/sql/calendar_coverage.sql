SELECT strftime(full_date, '%Y%m%d')::INTEGER AS date_id, full_date,
       year(full_date)::INTEGER AS year, month(full_date)::INTEGER AS month,
       day(full_date)::INTEGER AS day, dayname(full_date) AS day_name,
       (isodow(full_date) > 5)::INTEGER AS is_weekend,
       coalesce(total_events, 0) AS total_events
FROM (SELECT DATE '2024-01-01' + range::INTEGER AS full_date FROM range(731))
LEFT JOIN ${events_per_day} counted ON counted.day = full_date
