-- The newest valid message about each order in each order topic.
SELECT * FROM sent_orders
QUALIFY row_number() OVER (PARTITION BY topic, order_id, product_type
  ORDER BY record_time DESC, partition_id DESC, msg_offset DESC) = 1
