-- The last value of each top-level field, as text if it is a string and as a number if an integer.
SELECT topic, partition_id, msg_offset, record_time, f.key AS field_name,
  f.type = 'NULL' AS is_null,
  CASE WHEN f.type = 'VARCHAR' THEN f.value ->> '$' END AS text,
  CASE WHEN f.type IN ('BIGINT', 'UBIGINT') THEN try_cast(f.value ->> '$' AS BIGINT) END AS number
FROM json_objects, json_each(CASE WHEN json_valid(payload) THEN payload END) AS f
QUALIFY row_number() OVER (PARTITION BY topic, partition_id, msg_offset, f.key
  ORDER BY f.id DESC) = 1
