-- Each purchase with every order of its session, ranked by preference.
SELECT p.*, o.* EXCLUDE (user_id, session_id, event_time, premium_amount),
  o.event_time AS order_time, o.premium_amount AS order_premium,
  count(*) OVER (PARTITION BY p.event_time, p.user_id, p.session_id) AS candidates,
  row_number() OVER (PARTITION BY p.event_time, p.user_id, p.session_id
    ORDER BY o.event_time <> p.event_time, financial_id) AS candidate_rank
FROM current_purchases p JOIN current_orders o ON o.user_id = p.user_id
  AND o.session_id = p.session_id
