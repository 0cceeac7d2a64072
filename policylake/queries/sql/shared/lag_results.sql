-- The outcome of each lag check.
SELECT check_name,
  CASE WHEN topic IS NULL THEN NULL WHEN high IS NULL THEN 0
    WHEN coalesce(consumer_group, '') = '' THEN high ELSE high - done END::BIGINT AS check_value,
  CASE WHEN topic IS NULL THEN 'error' WHEN high IS NULL THEN 'warn'
    WHEN consumer_group <> '' AND high - done > max_lag THEN 'fail' ELSE 'pass' END AS status
FROM (
  SELECT check_name, topic, consumer_group, max_lag, sum(next_offset) AS high,
    sum(greatest(committed_offset, 0)) AS done
  FROM dq_checks
  LEFT JOIN (SELECT topic, partition_id, max(msg_offset) + 1 AS next_offset FROM topic_messages
    GROUP BY ALL)
    USING (topic)
  LEFT JOIN last_commits USING (consumer_group, topic, partition_id)
  WHERE check_type = 'kafka_lag' GROUP BY ALL
)
