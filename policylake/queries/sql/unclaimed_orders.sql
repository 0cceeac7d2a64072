SELECT *, CASE WHEN session_purchases = 0 THEN 'no_purchase' WHEN taken_by = 0 THEN 'passed_over'
  ELSE 'shared' END AS finding
FROM (
  SELECT financial_id, order_id, product_type, premium_amount,
    (SELECT count(*) FROM matched_purchases WHERE financial_id = o.financial_id) AS taken_by,
    (SELECT count(*) FROM current_purchases WHERE user_id = o.user_id AND session_id = o.session_id)
      AS session_purchases
  FROM current_orders o
) WHERE taken_by <> 1
