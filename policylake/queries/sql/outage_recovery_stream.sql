WITH sent AS (
  SELECT *, CASE WHEN record_time < '2025-10-24 13:30:00' THEN 'first'
    WHEN record_time < '2025-10-27 13:30:00' THEN 'missed' ELSE 'second' END AS run
  FROM sent_purchases
), sides AS (
  SELECT 'before' AS side, * FROM sent WHERE run = 'first'
  QUALIFY row_number() OVER (PARTITION BY event_time, user_id, session_id
    ORDER BY record_time DESC, partition_id DESC, msg_offset DESC) = 1
  UNION ALL
  SELECT 'after', * FROM sent WHERE run <> 'second'
  QUALIFY row_number() OVER (PARTITION BY event_time, user_id, session_id
    ORDER BY record_time DESC, partition_id DESC, msg_offset DESC) = 1
  UNION ALL
  SELECT run, * FROM sent
  WHERE run = 'first' OR (run = 'second' AND (window_start + INTERVAL 2 HOUR
    <= (SELECT max(event_time) FROM sent WHERE run = 'first')) IS NOT TRUE)
), amounts AS (
  SELECT side, window_start, channel, city, coalesce(premium_amount, 0)::HUGEINT AS premium,
    CASE side WHEN 'after' THEN 1 WHEN 'before' THEN -1 ELSE 0 END AS sign
  FROM sides
), judged AS (
  SELECT *, sum(sign) OVER own <> 0 OR sum(sign * premium) OVER own <> 0 AS repaired
  FROM amounts WINDOW own AS (PARTITION BY window_start, channel, city)
)
SELECT window_start, channel, city, count(*)::INTEGER AS purchase_count,
  sum(premium)::BIGINT AS total_premium, repaired
FROM judged WHERE side IN ('second', if(repaired, 'after', 'first'))
GROUP BY ALL
