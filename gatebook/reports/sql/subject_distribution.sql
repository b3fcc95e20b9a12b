SELECT department AS subject, sum(micros) / 3.6e9 AS total_hours,
       sum(micros) / nullif(sum(sum(micros)) OVER (), 0) AS share
FROM ${day_spans} JOIN teachers USING (badge_id)
GROUP BY department
