-- What each of the shipped checks on the input tables measures.
SELECT
  abs((SELECT sum(premium_amount) FROM current_orders)
    - (SELECT sum(premium_amount) FROM current_purchases)) AS order_premium_matches_purchases,
  abs(sum(final_amount - premium_amount - tax_amount + discount_amount)) AS billed_total_adds_up,
  100 * count_if(payment_status = 'failed') / count(*) AS failed_payments_percent,
  (SELECT 100 * count_if(event_time > ingested_at) / count(*) FROM user_events)
    AS events_ahead_of_arrival_percent,
  (SELECT count(*) - count(premium_amount) FROM user_events WHERE event_type = 'purchase')
    AS purchases_without_amount,
  (SELECT count_if(severity = 'critical') FROM dq_checks) AS critical_checks_are_declared
FROM financial_order
