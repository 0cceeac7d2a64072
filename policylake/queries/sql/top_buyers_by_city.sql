SELECT city, (row_number() OVER (PARTITION BY city ORDER BY total_premium DESC, user_id))::INTEGER
  AS buyer_rank,
  user_id, purchases, total_premium,
  total_premium / nullif(sum(total_premium) OVER (PARTITION BY city), 0) AS city_share
FROM (
  SELECT city, user_id, count(*) AS purchases,
    coalesce(sum(premium_amount), 0)::BIGINT AS total_premium
  FROM current_purchases GROUP BY ALL
) QUALIFY buyer_rank <= 10
