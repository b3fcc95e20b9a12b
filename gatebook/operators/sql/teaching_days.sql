-- The weekdays between the first and last swipe that are not holidays.
SELECT date_id, row_number() OVER (ORDER BY date_id) AS day_number
FROM ${event_dates} ANTI JOIN holidays USING (date_id)
WHERE isodow(date_id) <= 5
