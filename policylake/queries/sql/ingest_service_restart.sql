WITH logged AS (
  SELECT date_trunc('hour', event_time) AS window_start, count(*) AS purchases,
    sum(premium_amount) AS premium
  FROM newest_sent_events WHERE event_type = 'purchase' GROUP BY ALL
), rolled AS (
  SELECT window_start, count(*) AS purchases, sum(premium_amount) AS premium FROM sent_purchases
  WHERE record_time < '2025-10-27 13:30:00' OR (window_start + INTERVAL 2 HOUR
    <= (SELECT max(event_time) FROM sent_purchases
      WHERE record_time < '2025-10-27 13:30:00')) IS NOT TRUE
  GROUP BY ALL
)
SELECT window_start, l.purchases AS log_purchases, coalesce(l.premium, 0)::BIGINT AS log_premium,
  coalesce(r.purchases, 0) AS rollup_purchases, coalesce(r.premium, 0)::BIGINT AS rollup_premium
FROM logged l LEFT JOIN rolled r USING (window_start)
