SELECT date_id,
       year(date_id)::INTEGER AS year, month(date_id)::INTEGER AS month,
       day(date_id)::INTEGER AS day,
       (isodow(date_id) % 7)::INTEGER AS day_of_week,
       weekofyear(date_id)::INTEGER AS week_of_year,
       isodow(date_id) > 5 AS is_weekend,
       date_id IN (SELECT date_id FROM holidays) AS is_holiday
FROM (SELECT DATE '2026-01-01' + range::INTEGER AS date_id FROM range(730))
