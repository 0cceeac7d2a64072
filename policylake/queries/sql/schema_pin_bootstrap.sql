SELECT check_name, target_table, table_definition, new_sha256
FROM schema_results WHERE status IN ('warn', 'fail')
