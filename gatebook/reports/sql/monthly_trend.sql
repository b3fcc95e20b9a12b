SELECT year, month, year || '-' || month AS month_label, sum(micros) / 3.6e9 AS hours
FROM ${day_spans}
GROUP BY ALL
