WITH RECURSIVE moments AS (
    SELECT DISTINCT badge_id, date_trunc('second', in_time) AS came,
                    date_trunc('second', out_time) AS went
    FROM ${complete_sessions}
), links AS (
    SELECT one.badge_id, other.badge_id AS partner
    FROM moments one JOIN moments other USING (came, went)
    WHERE one.badge_id <> other.badge_id
    GROUP BY one.badge_id, other.badge_id
    HAVING count(DISTINCT came::DATE) >= 3
), reached AS (
    SELECT badge_id, partner FROM links
    UNION
    SELECT reached.badge_id, links.partner
    FROM reached JOIN links ON links.badge_id = reached.partner
)
SELECT badge_id, min(partner) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.badge_id = reached.badge_id) AS linked_badges
FROM reached
GROUP BY badge_id
