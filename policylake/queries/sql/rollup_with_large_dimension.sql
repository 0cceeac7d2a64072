WITH delivered AS (
  SELECT *, date_trunc('hour', event_time) AS window_start,
    least(greatest((record_time - INTERVAL 810 MINUTE)::DATE - DATE '2025-09-19', 1), 50)
      AS delivery_no,
    record_time >= '2025-10-24 13:30:00' AS is_refreshed
  FROM sent_events WHERE event_type = 'purchase'
), cities AS (
  SELECT false AS is_refreshed, user_id, city FROM users
  UNION ALL SELECT true, user_id, city FROM exported_users
)
SELECT window_start, channel, city, count(*)::INTEGER AS purchase_count,
  sum(premium_amount)::BIGINT AS total_premium, avg(premium_amount) AS avg_premium
FROM delivered d LEFT JOIN cities USING (is_refreshed, user_id)
WHERE (window_start + INTERVAL 2 HOUR
  <= (SELECT max(event_time) FROM delivered WHERE delivery_no < d.delivery_no)) IS NOT TRUE
GROUP BY ALL
