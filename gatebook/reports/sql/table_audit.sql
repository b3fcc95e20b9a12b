-- The audit of a data folder, which holds the swipes and the people but no fact yet.
WITH keys (table_name, table_key) AS (
    VALUES ('badge_events', 'event_id'), ('holidays', 'date_id'),
           ('students', 'badge_id'), ('students', 'student_id'),
           ('teachers', 'badge_id'), ('teachers', 'teacher_id')
), copies (table_name, table_key, n, filled) AS (
    SELECT 'badge_events', 'event_id', count(*), count(event_id) FROM badge_events GROUP BY event_id
    UNION ALL
    SELECT 'holidays', 'date_id', count(*), count(date_id) FROM holidays GROUP BY date_id
    UNION ALL
    SELECT 'students', 'badge_id', count(*), count(badge_id) FROM students GROUP BY badge_id
    UNION ALL
    SELECT 'students', 'student_id', count(*), count(student_id) FROM students GROUP BY student_id
    UNION ALL
    SELECT 'teachers', 'badge_id', count(*), count(badge_id) FROM teachers GROUP BY badge_id
    UNION ALL
    SELECT 'teachers', 'teacher_id', count(*), count(teacher_id) FROM teachers GROUP BY teacher_id
)
SELECT table_name, table_key, coalesce(sum(n), 0)::BIGINT AS row_count,
       count(n) AS distinct_keys, count(*) FILTER (n > 1) AS repeated_keys,
       coalesce(sum(n - filled), 0)::BIGINT AS null_key_rows
FROM keys LEFT JOIN copies USING (table_name, table_key)
GROUP BY ALL
