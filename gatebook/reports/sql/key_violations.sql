WITH offered (check_name, key_value, is_stored) AS (
    SELECT 'event_id', event_id::VARCHAR, true FROM badge_events
    UNION ALL SELECT 'event_id', event_id::VARCHAR, false FROM event_inbox
    UNION ALL SELECT 'student_badge', badge_id, true FROM students
    UNION ALL SELECT 'teacher_badge', badge_id, true FROM teachers
    UNION ALL SELECT person_type || '_badge', badge_id, false
              FROM roster_feed WHERE person_type IN ('student', 'teacher')
)
SELECT check_name, key_value,
       count(*) FILTER (is_stored) AS stored_rows, count(*) FILTER (NOT is_stored) AS incoming_rows
FROM offered
GROUP BY check_name, key_value
HAVING count(key_value) > 1
