WITH months AS (
    SELECT department, date_trunc('month', date_id) AS starts, sum(micros) / 3.6e9 AS hours
    FROM ${day_pieces} JOIN students USING (badge_id)
    GROUP BY ALL
)
SELECT this.department, year(this.starts)::INTEGER AS year, month(this.starts)::INTEGER AS month,
       this.hours AS total_hours, earlier.hours AS previous_hours,
       this.hours / earlier.hours AS ratio
FROM months this
LEFT JOIN months earlier ON earlier.department IS NOT DISTINCT FROM this.department
                        AND earlier.starts + INTERVAL 1 MONTH = this.starts
