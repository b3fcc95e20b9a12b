SELECT unknown.badge_id, any_value(known.badge_id) AS known_badge_id, event_count, last_seen
FROM ${unknown_badges} unknown
JOIN ${directory} known ON upper(trim(known.badge_id, ' ')) = upper(trim(unknown.badge_id, ' '))
GROUP BY ALL
HAVING count(*) = 1
