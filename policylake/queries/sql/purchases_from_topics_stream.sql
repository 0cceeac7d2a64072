SELECT p.event_time, p.user_id, p.session_id, event_hash, channel, p.premium_amount, city,
  o.order_id, o.product_type, financial_id, final_amount, payment_status, d.s['insurer'] AS insurer
FROM newest_sent_events p
JOIN financial_mirror o ON o.user_id = p.user_id AND o.session_id = p.session_id
LEFT JOIN users u ON u.user_id = p.user_id
LEFT JOIN mirrored_rows d
  ON d.topic <> 'financial_order' AND d.product_type = o.product_type AND d.order_id = o.order_id
WHERE event_type = 'purchase'
QUALIFY row_number() OVER (PARTITION BY p.event_time, p.user_id, p.session_id
  ORDER BY o.event_time <> p.event_time, financial_id, o.order_id, o.product_type) = 1
