-- The outcome of each check on bounds or on being above zero.
SELECT check_name, check_type, value AS check_value, CASE
    WHEN value IS NULL THEN 'error'
    WHEN check_type = 'sql_nonzero' THEN if(value > 0, 'pass', 'fail')
    WHEN value < min_value OR value > max_value THEN 'fail' ELSE 'pass' END AS status
FROM dq_checks c LEFT JOIN layer_values v ON v.layer = layer_a AND v.metric = c.metric
WHERE check_type = 'sql_nonzero'
  OR (check_type = 'sql_threshold' AND c.metric IS DISTINCT FROM 'age')
