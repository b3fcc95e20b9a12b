SELECT badge_id, date_id, total_hours, total_sessions,
       coalesce(role, 'Student') AS role, name, department, year_or_sem,
       day_of_week, week_of_year, is_weekend, is_holiday
FROM ${daily_fact}
JOIN ${dim_date_load} USING (date_id)
LEFT JOIN ${directory} USING (badge_id)
