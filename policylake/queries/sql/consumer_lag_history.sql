WITH commits AS (
  SELECT consumer_group, topic, partition_id, committed_at,
    greatest(max(committed_offset), 0) AS read_position
  FROM offset_commits GROUP BY ALL
), measured AS (
  SELECT c.*, coalesce(max(msg_offset) + 1, 0) AS high_offset
  FROM commits c LEFT JOIN topic_messages m
    ON m.topic = c.topic AND m.partition_id = c.partition_id AND record_time <= committed_at
  GROUP BY ALL
)
SELECT *, high_offset - read_position AS offset_lag, read_position < lag(read_position, 1, 0)
  OVER (PARTITION BY consumer_group, topic, partition_id ORDER BY committed_at) AS rewound
FROM measured
