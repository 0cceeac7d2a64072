WITH fields AS (
  SELECT topic, record_time::DATE AS record_day, field_name, count(*) AS messages FROM json_fields
  GROUP BY ALL
), days AS (
  SELECT topic, record_time::DATE AS record_day, count(*) AS objects FROM json_objects GROUP BY ALL
)
SELECT fields.*, messages / objects AS field_share, EXISTS (
  SELECT 1 FROM stored_columns
  WHERE table_name = topic AND column_name = field_name AND table_name <> 'users'
    AND column_name <> 'ingested_at'
) AS declared
FROM fields JOIN days USING (topic, record_day)
