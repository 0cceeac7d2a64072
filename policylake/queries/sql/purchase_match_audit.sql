SELECT event_time, user_id, session_id,
  CASE WHEN order_time = event_time THEN 'event' WHEN order_time <> event_time THEN 'session'
    ELSE 'none' END AS match_kind,
  financial_id, p.premium_amount AS event_premium, order_premium,
  coalesce(p.premium_amount = order_premium, false) AS premium_agrees
FROM current_purchases p LEFT JOIN matched_purchases USING (event_time, user_id, session_id)
