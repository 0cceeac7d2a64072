SELECT partition_id, msg_offset, record_time, reason, payload FROM judged_events
WHERE reason IS NOT NULL
