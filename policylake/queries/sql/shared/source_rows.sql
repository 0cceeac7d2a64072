-- The rows of all five order tables, each under the name of its table.
SELECT 'financial_order' AS topic, financial_id AS source_id, user_id, event_time, created_at
FROM financial_order
UNION ALL SELECT product_type || '_order', order_id, user_id, event_time, created_at
  FROM product_rows
