-- The newest valid message about each event among those sent on the day of the outage.
SELECT * FROM sent_events WHERE record_time::DATE = DATE '2025-10-15'
QUALIFY row_number() OVER (PARTITION BY event_time, user_id, session_id, event_type
  ORDER BY record_time DESC, partition_id DESC, msg_offset DESC) = 1
