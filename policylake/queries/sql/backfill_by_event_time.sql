SELECT event_time, user_id, session_id, event_type,
  if(r.event_hash IS NULL, e.channel, r.channel) AS channel,
  if(r.event_hash IS NULL, e.premium_amount, r.premium_amount) AS premium_amount,
  city, device_type, signup_date, coalesce(r.event_hash, e.event_hash) AS event_hash,
  CASE WHEN r.event_hash IS NULL THEN 'stored' WHEN e.event_hash IS NULL THEN 'added'
    ELSE 'replaced' END AS origin
FROM current_events e
FULL JOIN (SELECT * FROM newest_sent_events WHERE event_time::DATE = DATE '2025-10-15') r
  USING (event_time, user_id, session_id, event_type)
LEFT JOIN users USING (user_id)
