-- The mirror of the financial table, with the time at which each row was sent.
SELECT n['financial_id'] AS financial_id, order_id, product_type, user_id, session_id, event_time,
  n['premium_amount'] AS premium_amount, n['discount_amount'] AS discount_amount,
  n['tax_amount'] AS tax_amount, n['final_amount'] AS final_amount,
  s['payment_method'] AS payment_method, s['payment_status'] AS payment_status,
  n['installments_count']::INTEGER AS installments_count, created_at, record_time
FROM mirrored_rows WHERE topic = 'financial_order'
