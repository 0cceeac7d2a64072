-- The valid purchase messages, repeats included, with their hour and the buyer's city.
SELECT e.*, date_trunc('hour', event_time) AS window_start, city
FROM sent_events e LEFT JOIN users USING (user_id) WHERE event_type = 'purchase'
