-- The lengths whose quantiles are estimated per role and department.
SELECT coalesce(role, 'Student') AS role, department, micros / 3.6e9 AS hours
FROM ${complete_sessions} LEFT JOIN ${directory} USING (badge_id)
