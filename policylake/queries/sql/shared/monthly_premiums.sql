-- All premiums of each product and month, in ascending order.
SELECT product_type, year(event_time) * 100 + month(event_time) AS event_month,
  list(premium_amount ORDER BY premium_amount) AS premiums
FROM current_orders GROUP BY ALL
