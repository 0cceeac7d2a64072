-- Each invalid message of the order topics, with its first problem.
SELECT * EXCLUDE (position) FROM (
  SELECT topic, partition_id, msg_offset, CASE
      WHEN NOT is_object THEN 'not_object'
      WHEN NOT list_contains(given, column_name) THEN 'missing'
      WHEN kind = 'string' THEN CASE WHEN s[column_name] IS NULL THEN 'wrong_type' END
      WHEN n[column_name] IS NULL THEN 'wrong_type'
      WHEN column_name = 'user_id' THEN NULL
      WHEN n[column_name] < 0 OR n[column_name] > CASE
        WHEN kind = 'timestamp' THEN 4294967295999 WHEN column_name = 'vehicle_year' THEN 65535
        WHEN column_name = 'property_area_m2' THEN 2147483647 WHEN kind = 'int' THEN 255 END
      THEN 'out_of_range'
    END AS reason, CASE WHEN is_object THEN column_name END AS field_name, payload, position
  FROM parsed_messages JOIN stored_columns ON table_name = topic AND ends_with(topic, '_order')
) WHERE reason IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic, partition_id, msg_offset ORDER BY position) = 1
