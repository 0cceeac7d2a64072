SELECT event_time, user_id, session_id, event_type, channel, premium_amount,
  city, device_type, signup_date, event_hash,
  if(msg_offset < committed_offset, 'backfill', 'stream') AS origin
FROM sent_events
LEFT JOIN (
  SELECT partition_id, committed_offset FROM last_commits
  WHERE consumer_group = 'standby_loader' AND topic = 'user_events' AND committed_offset >= 0
) USING (partition_id)
LEFT JOIN users USING (user_id)
QUALIFY row_number() OVER (PARTITION BY event_time, user_id, session_id, event_type
  ORDER BY origin DESC, record_time DESC, partition_id DESC, msg_offset DESC) = 1
