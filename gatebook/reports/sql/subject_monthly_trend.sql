SELECT year, month, department AS subject, year || '-' || month AS month_label,
       sum(micros) / 3.6e9 AS total_hours
FROM ${day_spans} JOIN teachers USING (badge_id)
GROUP BY ALL
