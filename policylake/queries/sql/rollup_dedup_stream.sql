SELECT window_start, channel, city, count(*)::INTEGER AS purchase_count,
  sum(premium_amount)::BIGINT AS total_premium, avg(premium_amount) AS avg_premium
FROM (
  SELECT * FROM sent_purchases
  QUALIFY row_number() OVER (PARTITION BY event_time, user_id, session_id
    ORDER BY record_time, partition_id, msg_offset) = 1
) GROUP BY ALL
