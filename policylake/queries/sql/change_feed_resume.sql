WITH published AS (
  SELECT topic, if(topic = 'financial_order', n['financial_id'], order_id) AS source_id
  FROM sent_orders
), unsent AS (
  SELECT topic, source_id, (SELECT max(source_id) FROM published WHERE topic = r.topic)
    AS cursor_id, created_at
  FROM source_rows r ANTI JOIN published USING (topic, source_id)
)
SELECT topic, source_id, cursor_id,
  if(cursor_id IS NULL OR cursor_id < source_id, 'pending', 'skipped') AS feed_state,
  if(feed_state = 'pending',
    (row_number() OVER (PARTITION BY topic, feed_state ORDER BY source_id) + 999) // 1000, NULL)
      AS poll_no,
  created_at
FROM unsent
