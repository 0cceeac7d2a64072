-- The outcome of each equality check.
SELECT check_name, CASE WHEN b.value IS NOT NULL THEN a.value END AS value_a,
  CASE WHEN a.value IS NOT NULL THEN b.value END AS value_b, abs(a.value - b.value) AS check_value,
  CASE WHEN check_value IS NULL THEN 'error' WHEN check_value <= coalesce(tolerance, 0) THEN 'pass'
    ELSE 'fail' END AS status
FROM dq_checks c
LEFT JOIN layer_values a ON a.layer = layer_a AND a.metric = c.metric
LEFT JOIN layer_values b ON b.layer = layer_b AND b.metric = c.metric
WHERE check_type = 'sql_equality'
