WITH deliveries(delivery_no, until) AS (
  VALUES (1, TIMESTAMP '2025-10-08 10:30:00'), (2, '2025-10-27 13:30:00'), (3, 'infinity')
), logged AS (
  SELECT * FROM sent_events JOIN deliveries ON record_time < until LEFT JOIN users USING (user_id)
  QUALIFY row_number() OVER (PARTITION BY delivery_no, event_time, user_id, session_id, event_type
    ORDER BY record_time DESC, partition_id DESC, msg_offset DESC) = 1
), mirrored AS (
  SELECT * FROM sent_orders JOIN deliveries ON record_time < until
  WHERE topic = 'financial_order'
  QUALIFY row_number() OVER (PARTITION BY delivery_no, order_id, product_type
    ORDER BY record_time DESC, partition_id DESC, msg_offset DESC) = 1
), delivered AS (
  SELECT *, (SELECT min(delivery_no) FROM deliveries WHERE record_time < until) AS came_with
  FROM sent_purchases
), counted AS (
  SELECT * FROM delivered d
  WHERE (window_start + INTERVAL 2 HOUR
    <= (SELECT max(event_time) FROM delivered WHERE came_with < d.came_with)) IS NOT TRUE
), shown(delivery_no, view_name, time, city, purchases, premium) AS (
  SELECT delivery_no, 'event_log', event_time, city, if(event_type = 'purchase', 1, 0),
    if(event_type = 'purchase', premium_amount, 0)
  FROM logged
  UNION ALL
  SELECT delivery_no, 'wide_purchases', event_time, city, 1, premium_amount
  FROM logged SEMI JOIN mirrored USING (delivery_no, user_id, session_id)
  WHERE event_type = 'purchase'
  UNION ALL
  SELECT delivery_no, 'rollup', window_start, city, count(*), sum(premium_amount)
  FROM counted JOIN deliveries ON came_with <= delivery_no
  GROUP BY delivery_no, window_start, channel, city
)
SELECT delivery_no, view_name, time::DATE AS event_day, count(*) AS row_count,
  count(DISTINCT city) AS cities, sum(purchases)::BIGINT AS purchases,
  coalesce(sum(premium), 0)::DECIMAL(38, 0) AS purchase_premium
FROM shown GROUP BY ALL
