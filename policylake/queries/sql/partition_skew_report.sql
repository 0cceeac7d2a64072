WITH partitions AS (
  SELECT topic, partition_id, count(*) AS messages,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
    count(*) - count(msg_key) AS null_keys, count(DISTINCT msg_key) AS distinct_keys
  FROM topic_messages GROUP BY ALL
), heaviest AS (
  SELECT topic, partition_id, msg_key, count(*) AS sent
  FROM topic_messages WHERE msg_key IS NOT NULL GROUP BY topic, partition_id, msg_key
  QUALIFY row_number() OVER (PARTITION BY topic, partition_id ORDER BY sent DESC, msg_key) = 1
)
SELECT partitions.*, msg_key AS top_key, coalesce(sent, 0) AS top_key_messages,
  messages / avg(messages) OVER (PARTITION BY topic) AS load_ratio
FROM partitions LEFT JOIN heaviest USING (topic, partition_id)
