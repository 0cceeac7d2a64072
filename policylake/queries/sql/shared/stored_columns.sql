-- The columns of the tables whose definitions can be pinned.
SELECT table_name, column_name, ordinal_position AS position,
  CASE WHEN data_type LIKE 'TIMESTAMP%' THEN 'timestamp' WHEN data_type = 'VARCHAR' THEN 'string'
    WHEN data_type = 'INTEGER' THEN 'int' ELSE lower(data_type) END AS kind
FROM information_schema.columns
WHERE table_name IN
  ('users', 'user_events', 'financial_order', 'third_order', 'body_order', 'medical_order',
    'fire_order')
