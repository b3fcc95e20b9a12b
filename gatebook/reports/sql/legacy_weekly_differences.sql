WITH dates AS ${event_dates},
     legacy AS (WITH stays AS ${legacy_sessions} SELECT * FROM ${weekly_fact}),
     corrected AS (WITH stays AS ${closed_sessions} SELECT * FROM ${weekly_fact})
SELECT badge_id, date_id,
       legacy.total_hours AS legacy_hours, legacy.total_sessions AS legacy_sessions,
       corrected.total_hours AS corrected_hours, corrected.total_sessions AS corrected_sessions
FROM legacy FULL JOIN corrected USING (badge_id, date_id)
WHERE coalesce(legacy.first_in_time, corrected.first_in_time) IS NOT NULL
  AND (legacy_hours IS DISTINCT FROM corrected_hours
       OR legacy_sessions IS DISTINCT FROM corrected_sessions)
