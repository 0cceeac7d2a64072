WITH compared AS (
  SELECT order_id, product_type, m.financial_id IS NULL AS is_new, concat_ws(',',
      if(o.financial_id <> m.financial_id, 'financial_id', NULL),
      if(o.user_id <> m.user_id, 'user_id', NULL),
      if(o.session_id <> m.session_id, 'session_id', NULL),
      if(date_trunc('second', o.event_time) <> m.event_time, 'event_time', NULL),
      if(o.premium_amount <> m.premium_amount, 'premium_amount', NULL),
      if(o.discount_amount <> m.discount_amount, 'discount_amount', NULL),
      if(o.tax_amount <> m.tax_amount, 'tax_amount', NULL),
      if(o.final_amount <> m.final_amount, 'final_amount', NULL),
      if(o.payment_method <> m.payment_method, 'payment_method', NULL),
      if(o.payment_status <> m.payment_status, 'payment_status', NULL),
      if(o.installments_count <> m.installments_count, 'installments_count', NULL),
      if(date_trunc('second', o.created_at) <> m.created_at, 'created_at', NULL)
    ) AS changed_columns, o.financial_id, o.premium_amount, o.payment_status
  FROM current_orders o FULL JOIN financial_mirror m USING (order_id, product_type)
)
SELECT order_id, product_type,
  CASE WHEN is_new THEN 'insert' WHEN financial_id IS NULL THEN 'delete'
    WHEN changed_columns <> '' THEN 'update' ELSE 'keep' END AS merge_action,
  changed_columns, financial_id, premium_amount, payment_status
FROM compared
