SELECT topic, partition_id, msg_offset + 1 AS first_missing, next_offset - 1 AS last_missing,
  next_offset - msg_offset - 1 AS missing_count, record_time AS time_before, time_after
FROM (
  SELECT *, lead(msg_offset) OVER in_order AS next_offset,
    lead(record_time) OVER in_order AS time_after
  FROM topic_messages WINDOW in_order AS (PARTITION BY topic, partition_id ORDER BY msg_offset)
) WHERE next_offset - msg_offset > 1
