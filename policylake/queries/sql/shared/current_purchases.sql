-- The newest stored version of each purchase, with its hour, its month and its user's attributes.
SELECT e.*, date_trunc('hour', event_time) AS window_start,
  (year(event_time) * 100 + month(event_time))::INTEGER AS event_month, city, device_type,
    signup_date
FROM current_events e LEFT JOIN users USING (user_id) WHERE event_type = 'purchase'
