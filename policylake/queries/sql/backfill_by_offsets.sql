WITH positions AS (
  SELECT partition_id, max(committed_offset) FILTER (consumer_group = 'standby_loader')
    AS start_offset,
    max(committed_offset) FILTER (consumer_group = 'rollup_writer') AS end_offset
  FROM last_commits WHERE topic = 'user_events' AND committed_offset >= 0 GROUP BY ALL
)
SELECT event_time, user_id, session_id, event_type, channel, premium_amount,
  city, device_type, signup_date, event_hash
FROM sent_events LEFT JOIN positions USING (partition_id) LEFT JOIN users USING (user_id)
WHERE (msg_offset < start_offset OR msg_offset >= end_offset) IS NOT TRUE
QUALIFY row_number() OVER (PARTITION BY event_time, user_id, session_id, event_type
  ORDER BY record_time DESC, partition_id DESC, msg_offset DESC) = 1
