SELECT badge_id, count(*) AS estimated_events, sum(count(*)) OVER ()::BIGINT AS total_events
FROM badge_events
GROUP BY badge_id
QUALIFY estimated_events * 100 > total_events
