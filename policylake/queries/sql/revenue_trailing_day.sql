SELECT g.window_start, g.channel, g.city,
  coalesce(sum(premium_amount) FILTER (p.window_start = g.window_start), 0)::BIGINT
    AS total_premium,
  count(*) FILTER (p.window_start > g.window_start - INTERVAL 24 HOUR) AS trailing_purchases,
  coalesce(sum(premium_amount) FILTER (p.window_start > g.window_start - INTERVAL 24 HOUR),
    0)::BIGINT
    AS trailing_premium,
  coalesce(sum(premium_amount) FILTER (p.window_start = g.window_start - INTERVAL 168 HOUR),
    0)::BIGINT
    AS week_before_premium
FROM (SELECT DISTINCT window_start, channel, city FROM current_purchases) g
JOIN current_purchases p ON p.channel IS NOT DISTINCT FROM g.channel AND p.city IS NOT DISTINCT
  FROM g.city
  AND p.window_start <= g.window_start
GROUP BY ALL
