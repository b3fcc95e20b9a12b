SELECT in_event_id, date_id, badge_id, effective_in, effective_out, micros / 3.6e9 AS hours
FROM ${day_pieces}
