WITH numbered AS (
    SELECT DISTINCT badge_id, badge_id LIKE 'B%' AS is_student,
           regexp_extract(badge_id, '[0-9]+')::BIGINT AS person_number
    FROM badge_events
    WHERE regexp_full_match(badge_id, '(BADGE|TEACHER)[0-9]{1,18}')
)
SELECT badge_id, if(is_student, 'student', 'teacher') AS person_type, person_number,
       concat(if(is_student, 'Student_', 'Teacher_'), person_number) AS name,
       ['Arts', 'Business', 'Engineering', 'Law', 'Medicine', 'Science'][person_number % 6 + 1]
           AS department,
       if(is_student, (person_number % 4 + 1)::VARCHAR, NULL) AS year_or_sem
FROM numbered
