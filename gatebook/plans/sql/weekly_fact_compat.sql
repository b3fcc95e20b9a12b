WITH stays AS ${legacy_sessions}, dates AS ${whole_weeks}
SELECT * FROM ${weekly_fact}
