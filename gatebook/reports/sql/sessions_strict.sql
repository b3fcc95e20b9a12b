SELECT * EXCLUDE (micros), micros / 3.6e9 AS session_hours FROM ${complete_sessions}
