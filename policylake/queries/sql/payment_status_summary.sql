SELECT (year(event_time) * 100 + month(event_time))::INTEGER AS event_month, product_type,
  payment_method,
  count(*) AS order_count, count(*) FILTER (attempts > 1) AS retried_orders,
  sum(discount_amount)::BIGINT AS total_discount, sum(tax_amount)::BIGINT AS total_tax,
  sum(final_amount)::BIGINT AS total_billed,
  sum(if(payment_status = 'paid', final_amount, 0))::BIGINT AS paid_amount,
  sum(if(payment_status = 'pending', final_amount, 0))::BIGINT AS pending_amount,
  sum(if(payment_status = 'failed', final_amount, 0))::BIGINT AS failed_amount
FROM current_orders
JOIN (SELECT order_id, product_type, count(*) AS attempts FROM financial_order GROUP BY ALL)
  USING (order_id, product_type)
GROUP BY ALL
