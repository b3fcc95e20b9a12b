-- Both dimensions after the roster feed, without their ids.
WITH stored AS (
    SELECT 'student' AS person_type, badge_id, name, department, year_or_sem FROM students
    UNION ALL
    SELECT 'teacher', badge_id, name, department, NULL FROM teachers
)
SELECT *, false AS is_new FROM stored
UNION ALL
SELECT person_type, badge_id, name, department, if(person_type = 'student', year_or_sem, NULL), true
FROM roster_feed ANTI JOIN stored USING (person_type, badge_id)
WHERE badge_id IS NOT NULL AND person_type IN ('student', 'teacher')
QUALIFY row_id = min(row_id) OVER (PARTITION BY person_type, badge_id)
