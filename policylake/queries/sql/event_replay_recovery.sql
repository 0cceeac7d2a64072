SELECT event_time, user_id, session_id, event_type, channel, premium_amount, event_hash,
  if(record_time >= '2025-11-02', 2, 1) AS run_no
FROM newest_sent_events
