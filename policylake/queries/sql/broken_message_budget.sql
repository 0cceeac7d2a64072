WITH numbered AS (
  SELECT topic, partition_id, msg_offset, reason,
    (row_number() OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) + 999) // 1000
      AS block_no
  FROM topic_messages LEFT JOIN order_problems USING (topic, partition_id, msg_offset)
  WHERE topic IN ('financial_order', 'third_order', 'body_order', 'medical_order', 'fire_order')
), blocks AS (
  SELECT topic, partition_id, block_no, min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset,
    count(*) AS messages, count(reason) AS broken, count(reason) > 1 AS over_budget
  FROM numbered GROUP BY ALL
)
SELECT *, NOT EXISTS (
  SELECT 1 FROM blocks
  WHERE topic = b.topic AND partition_id = b.partition_id AND block_no < b.block_no AND over_budget
) AS reached
FROM blocks b
