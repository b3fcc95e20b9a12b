WITH records AS (
    SELECT line_id, CASE WHEN json_valid(line) THEN line::JSON END AS record FROM swipe_lines
), swipe_log AS (
    SELECT line_id AS event_id,
           record ->> 'badge_id' AS badge_id, record ->> 'person_type' AS person_type,
           record ->> 'event_time' AS event_time, record ->> 'event_type' AS event_type
    FROM records
    WHERE json_type(record) = 'OBJECT'
), checked AS ${swipe_log_ingest}
SELECT line_id, coalesce(checked.status, 'corrupt') AS status,
       kept.badge_id, kept.person_type, kept.event_time, kept.event_type
FROM swipe_lines
LEFT JOIN checked ON checked.event_id = line_id
LEFT JOIN checked kept ON kept.event_id = line_id AND kept.status = 'accepted'
