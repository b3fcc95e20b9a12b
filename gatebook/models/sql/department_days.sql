-- The students' hours of every department on every date from 2026-01-01 through 2026-05-29.
WITH grid AS (
    SELECT department, DATE '2026-01-01' + unnest(range(149))::INTEGER AS date_id
    FROM (SELECT DISTINCT department FROM students)
), attended AS (
    SELECT department, date_id, micros FROM ${day_pieces} JOIN students USING (badge_id)
)
SELECT grid.department, grid.date_id, coalesce(sum(micros), 0) / 3.6e9 AS actual_hours
FROM grid
LEFT JOIN attended
  ON attended.department IS NOT DISTINCT FROM grid.department AND attended.date_id = grid.date_id
GROUP BY ALL
