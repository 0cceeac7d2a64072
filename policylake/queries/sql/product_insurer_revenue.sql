SELECT *,
  total_premium / nullif(sum(total_premium) OVER (PARTITION BY event_month, product_type), 0)
    AS premium_share
FROM (
  SELECT event_month, product_type, insurer, count(*) AS purchases,
    count(DISTINCT m.user_id) AS buyers,
    coalesce(sum(premium_amount), 0)::BIGINT AS total_premium
  FROM matched_purchases m LEFT JOIN product_rows USING (order_id, product_type) GROUP BY ALL
)
