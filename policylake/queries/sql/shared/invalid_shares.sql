-- Each topic's number of messages and its exact share of invalid ones.
SELECT topic, count(*) AS messages, avg(is_invalid::INTEGER) AS invalid_share
FROM (
  SELECT 'user_events' AS topic, reason IS NOT NULL AS is_invalid FROM judged_events
  UNION ALL SELECT topic, true FROM order_problems
  UNION ALL SELECT topic, false FROM sent_orders
) GROUP BY topic
