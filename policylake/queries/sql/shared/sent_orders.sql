-- The valid messages of the order topics, repeats included, with the fields that all of them have.
SELECT topic, partition_id, msg_offset, record_time, s, n,
  n['order_id'] AS order_id, n['user_id'] AS user_id, s['session_id'] AS session_id,
  CASE WHEN topic = 'financial_order' THEN s['product_type'] ELSE topic[:-7] END AS product_type,
  try(epoch_ms(n['event_time'] // 1000 * 1000)) AS event_time,
  try(epoch_ms(n['created_at'] // 1000 * 1000)) AS created_at
FROM parsed_messages ANTI JOIN order_problems USING (topic, partition_id, msg_offset)
WHERE topic IN ('financial_order', 'third_order', 'body_order', 'medical_order', 'fire_order')
