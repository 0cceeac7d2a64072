-- The outcome of each check on a layer's age.
SELECT check_name, newest_at, floor(0.000001 * epoch_us(TIMESTAMP '2025-11-09' - newest_at))::BIGINT
  AS check_value,
  CASE WHEN layer IS NULL THEN 'error'
    WHEN newest_at IS NULL OR check_value < 0 OR check_value < min_value OR check_value > max_value
    THEN 'fail' ELSE 'pass' END AS status
FROM dq_checks LEFT JOIN layer_totals ON layer = layer_a
WHERE check_type = 'sql_threshold' AND metric = 'age'
