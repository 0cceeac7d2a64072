-- The outcome of each schema check, with the table's definition and digest.
SELECT check_name, target_table, table_definition, expected_sha256,
  sha256(table_definition) AS new_sha256,
  CASE WHEN table_definition IS NULL THEN 'error'
    WHEN coalesce(expected_sha256, '') IN ('', 'BOOTSTRAP') THEN 'warn'
    WHEN expected_sha256 = new_sha256 THEN 'pass' ELSE 'fail' END AS status
FROM dq_checks LEFT JOIN (
  SELECT table_name, string_agg(column_name || ':' || kind, ',' ORDER BY position)
    AS table_definition
  FROM stored_columns GROUP BY ALL
) ON table_name = target_table
WHERE check_type = 'schema_sha'
