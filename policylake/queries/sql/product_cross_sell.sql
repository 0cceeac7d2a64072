WITH starts AS (
  SELECT user_id, product_type, min(event_time) AS started_at,
    count(*) OVER (PARTITION BY product_type) AS starters
  FROM current_orders WHERE payment_status = 'paid' GROUP BY user_id, product_type
)
SELECT a.product_type AS first_product, b.product_type AS next_product, count(*) AS user_count,
  max(a.starters) AS first_product_users, count(*) / max(a.starters) AS cross_sell_rate,
  avg(floor(0.000001 * epoch_us(b.started_at - a.started_at))) AS avg_seconds_between
FROM starts a JOIN starts b ON b.user_id = a.user_id AND b.started_at > a.started_at GROUP BY ALL
