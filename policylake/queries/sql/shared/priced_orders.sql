-- The orders that have a premium and a product row.
SELECT financial_id, product_type, premium_amount, event_time
FROM current_orders SEMI JOIN product_rows USING (order_id, product_type) WHERE premium_amount > 0
