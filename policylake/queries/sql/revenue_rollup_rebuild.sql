SELECT window_start, channel, city, count(*)::INTEGER AS purchase_count,
  sum(premium_amount)::BIGINT AS total_premium, avg(premium_amount) AS avg_premium
FROM current_purchases GROUP BY ALL
