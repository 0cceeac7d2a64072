-- The last financial row of each order.
SELECT * FROM financial_order
QUALIFY row_number() OVER (PARTITION BY order_id, product_type ORDER BY financial_id DESC) = 1
