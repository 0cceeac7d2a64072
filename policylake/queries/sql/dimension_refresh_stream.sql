SELECT event_time, user_id, session_id, event_type, channel, premium_amount,
  dimension_version, city, device_type, signup_date
FROM (SELECT *, if(record_time < '2025-10-24', 1, 2) AS dimension_version FROM newest_sent_events)
LEFT JOIN (SELECT 1 AS dimension_version, * FROM users UNION ALL SELECT 2, * FROM exported_users)
  USING (dimension_version, user_id)
