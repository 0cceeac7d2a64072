SELECT event_time, e.user_id, session_id, event_type, channel, premium_amount,
  d.city, d.device_type, d.signup_date,
  d.city IS DISTINCT FROM u.city OR d.device_type IS DISTINCT FROM u.device_type
    OR d.signup_date IS DISTINCT FROM u.signup_date AS changed
FROM current_events e
LEFT JOIN users u ON u.user_id = e.user_id
LEFT JOIN (SELECT false AS renewed, * FROM users UNION ALL SELECT true, * FROM exported_users) d
  ON d.user_id = e.user_id AND renewed = (event_time >= '2025-10-01' AND event_time < '2025-11-01')
