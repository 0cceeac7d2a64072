-- The newest valid message about each event.
SELECT * FROM sent_events
QUALIFY row_number() OVER (PARTITION BY event_time, user_id, session_id, event_type
  ORDER BY record_time DESC, partition_id DESC, msg_offset DESC) = 1
