SELECT check_name, target_table, table_definition, status FROM schema_results
