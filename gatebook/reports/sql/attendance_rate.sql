WITH taught AS ${teaching_days},
     attended AS (SELECT * FROM ${arrivals} JOIN taught USING (date_id)),
     people AS (
         SELECT 'student' AS person_type, badge_id FROM students
         UNION ALL
         SELECT 'teacher', badge_id FROM teachers
     ),
     counted AS (
         SELECT person_type, badge_id, (SELECT count(*) FROM taught) AS teaching_days,
                count(date_id) AS days_present
         FROM people LEFT JOIN attended USING (badge_id)
         GROUP BY person_type, badge_id
     )
SELECT *, days_present / nullif(teaching_days, 0) AS rate FROM counted
