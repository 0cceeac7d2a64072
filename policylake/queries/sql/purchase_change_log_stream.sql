WITH deliveries AS (
  SELECT n::INTEGER AS delivery_no,
    if(n < 11, TIMESTAMP '2025-10-29' + n * INTERVAL 1 DAY, 'infinity') AS until
  FROM range(1, 12) numbers(n)
), purchases AS (
  SELECT * FROM user_events JOIN deliveries ON ingested_at < until
  WHERE event_type = 'purchase'
  QUALIFY row_number() OVER (PARTITION BY delivery_no, event_time, user_id, session_id
    ORDER BY ingested_at DESC, premium_amount DESC NULLS LAST, channel DESC NULLS LAST) = 1
), orders AS (
  SELECT * FROM financial_order JOIN deliveries ON created_at < until
  QUALIFY row_number() OVER (PARTITION BY delivery_no, order_id, product_type
    ORDER BY financial_id DESC) = 1
), wide AS (
  -- The financial_id, and whether there is an insurer, fix all other columns of a wide row.
  SELECT delivery_no, p.event_time, p.user_id, p.session_id,
    struct_pack(channel, p.premium_amount, city, o.order_id, o.product_type, financial_id,
      final_amount, payment_status, insurer) AS content
  FROM purchases p
  JOIN orders o USING (delivery_no, user_id, session_id)
  LEFT JOIN users u ON u.user_id = p.user_id
  LEFT JOIN product_rows d
    ON d.order_id = o.order_id AND d.product_type = o.product_type AND d.created_at < p.until
  QUALIFY row_number() OVER (PARTITION BY delivery_no, p.event_time, p.user_id, p.session_id
    ORDER BY o.event_time <> p.event_time, financial_id) = 1
), earlier AS (
  SELECT * REPLACE (delivery_no + 1 AS delivery_no) FROM wide WHERE delivery_no < 11
)
SELECT delivery_no, event_time, user_id, session_id,
  CASE WHEN earlier.content IS NULL THEN 'insert' WHEN wide.content IS NULL THEN 'delete'
    ELSE 'update' END AS change_kind,
  unnest(wide.content)
FROM wide FULL JOIN earlier USING (delivery_no, event_time, user_id, session_id)
WHERE wide.content IS DISTINCT FROM earlier.content
