SELECT product_type,
  row_number() OVER (PARTITION BY product_type ORDER BY event_time, user_id, session_id)
    AS product_row_no,
  event_time, user_id, session_id, channel, premium_amount, order_id, final_amount
FROM matched_purchases
