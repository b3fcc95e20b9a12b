SELECT * EXCLUDE (next_event_id) FROM ${paired_swipes}
