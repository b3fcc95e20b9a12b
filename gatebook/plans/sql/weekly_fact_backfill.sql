WITH stays AS ${closed_sessions}, dates AS ${whole_weeks}
SELECT * FROM ${weekly_fact}
