SELECT *, false AS is_new FROM badge_events
UNION ALL
SELECT *, true FROM ${appended_events}
