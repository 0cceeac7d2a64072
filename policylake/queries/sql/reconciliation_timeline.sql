WITH versions AS (
  SELECT record_time, n['premium_amount'] AS premium_amount,
    lead(record_time, 1, TIMESTAMP 'infinity') OVER (PARTITION BY order_id, product_type
      ORDER BY record_time, partition_id, msg_offset) AS replaced_at
  FROM sent_orders WHERE topic = 'financial_order'
), slots AS (
  SELECT DISTINCT time_bucket(INTERVAL 120 SECOND, created_at) + INTERVAL 120 SECOND AS checked_at
  FROM (SELECT created_at FROM financial_order UNION ALL SELECT record_time FROM versions)
), in_source AS (
  SELECT checked_at, count(created_at) AS source_rows,
    coalesce(sum(premium_amount), 0)::DECIMAL(38, 0) AS source_premium
  FROM slots LEFT JOIN financial_order ON created_at < checked_at GROUP BY ALL
), in_mirror AS (
  SELECT checked_at, count(record_time) AS mirror_rows,
    coalesce(sum(premium_amount), 0)::DECIMAL(38, 0) AS mirror_premium
  FROM slots LEFT JOIN versions ON record_time < checked_at AND replaced_at >= checked_at
  GROUP BY ALL
)
SELECT checked_at, source_rows, mirror_rows, source_premium, mirror_premium,
  if(source_rows = mirror_rows AND source_premium = mirror_premium, 'pass', 'fail') AS status
FROM in_source JOIN in_mirror USING (checked_at)
