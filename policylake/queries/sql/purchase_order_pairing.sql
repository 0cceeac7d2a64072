SELECT user_id, session_id, pair_no, p.event_time AS purchase_time, financial_id,
  o.event_time AS order_time
FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, session_id ORDER BY event_time) AS pair_no
  FROM current_purchases
) p FULL JOIN (
  SELECT *, row_number() OVER (PARTITION BY user_id, session_id ORDER BY event_time, financial_id)
    AS pair_no
  FROM current_orders
) o USING (user_id, session_id, pair_no)
