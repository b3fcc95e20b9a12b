SELECT date_id, sum(micros) / 3.6e9 AS final_hours,
       coalesce(sum(micros) FILTER (out_time::DATE = date_id), 0) / 3.6e9 AS first_run_hours,
       coalesce(sum(micros) FILTER (out_time::DATE > date_id), 0) / 3.6e9 AS missed_hours,
       count(DISTINCT badge_id) FILTER (out_time::DATE > date_id) AS badges_affected
FROM ${day_pieces}
GROUP BY date_id
