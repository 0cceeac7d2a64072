WITH first_arrivals AS (
  SELECT event_time, user_id, session_id, event_type, min(ingested_at) AS event_at FROM user_events
  GROUP BY ALL
), parts AS (
  SELECT product_type, event_at, m.created_at AS order_at, d.created_at AS product_at
  FROM matched_purchases m JOIN first_arrivals USING (event_time, user_id, session_id, event_type)
  LEFT JOIN product_rows d USING (order_id, product_type)
), waits AS (
  SELECT product_type, CASE WHEN product_at IS NULL THEN 'no_product'
      WHEN product_at > event_at AND product_at > order_at THEN 'product'
      WHEN order_at > event_at THEN 'financial' ELSE 'event' END AS last_side,
    floor(0.000001 * epoch_us(greatest(event_at, order_at, product_at) - least(event_at, order_at,
      product_at)))::BIGINT AS wait
  FROM parts
)
SELECT product_type, last_side, count(*) AS purchases, avg(wait) AS avg_wait_seconds,
  max(wait) AS max_wait_seconds
FROM waits GROUP BY ALL
