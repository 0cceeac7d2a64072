WITH delivered AS (
  SELECT *, CASE WHEN record_time < '2025-10-08 10:30:00' THEN 1
    WHEN record_time < '2025-10-27 13:30:00' THEN 2 ELSE 3 END AS delivery_no
  FROM sent_purchases
), accepted AS (
  SELECT * FROM delivered d
  WHERE (window_start + INTERVAL 2 HOUR
    <= (SELECT max(event_time) FROM delivered WHERE delivery_no < d.delivery_no)) IS NOT TRUE
)
SELECT DISTINCT delivery_no, window_start, channel, city,
  (count(*) OVER so_far)::INTEGER AS purchase_count,
  (sum(premium_amount) OVER so_far)::BIGINT AS total_premium,
    avg(premium_amount) OVER so_far AS avg_premium
FROM accepted WINDOW so_far AS (PARTITION BY window_start, channel, city ORDER BY delivery_no)
