SELECT event_time, user_id, session_id, event_type, channel, premium_amount,
  city, device_type, signup_date, event_hash
FROM newest_sent_events LEFT JOIN users USING (user_id)
