SELECT event_time, user_id, session_id, event_type, channel, premium_amount,
  row_number() OVER (PARTITION BY user_id ORDER BY event_time, session_id, event_type) AS event_no
FROM current_events WHERE user_id IN (SELECT user_id FROM financial_order
WHERE payment_status = 'failed')
