SELECT event_time, user_id, session_id, event_type,
  CASE WHEN l.event_hash IS NULL THEN 'missing_in_log' WHEN t.event_hash IS NULL
    THEN 'missing_in_topic'
    ELSE 'differs' END AS finding,
  t.channel AS topic_channel, l.channel AS log_channel,
  t.premium_amount AS topic_premium, l.premium_amount AS log_premium
FROM newest_sent_events t FULL JOIN current_events l
  USING (event_time, user_id, session_id, event_type)
WHERE finding <> 'differs' OR t.channel IS DISTINCT FROM l.channel
  OR t.premium_amount IS DISTINCT FROM l.premium_amount
