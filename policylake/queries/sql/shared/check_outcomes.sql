-- Status and value of every declared check, of whatever type.
SELECT check_name, check_type, coalesce(severity, 'info') AS severity,
  coalesce(status, 'error') AS status, check_value
FROM dq_checks LEFT JOIN (
  SELECT check_name, status, check_value::DOUBLE AS check_value FROM equality_results
  UNION ALL SELECT check_name, status, check_value FROM volume_results
  UNION ALL SELECT check_name, status, check_value FROM freshness_results
  UNION ALL SELECT check_name, status, check_value FROM lag_results
  UNION ALL SELECT check_name, status, check_value FROM shape_results
  UNION ALL SELECT check_name, status, NULL FROM schema_results
) USING (check_name)
