WITH deliveries AS (
  SELECT n::INTEGER AS delivery_no,
    if(n < 8, TIMESTAMP '2025-11-01' + n * INTERVAL 1 DAY, 'infinity') AS until
  FROM range(1, 9) numbers(n)
), runs AS (
  SELECT *, unnest(range(1, 9))::INTEGER AS delivery_no FROM dq_checks
), messages AS (
  SELECT delivery_no, topic, partition_id, msg_offset,
    CASE WHEN json_valid(o.payload) THEN json_keys(o.payload) END AS found,
    row_number() OVER (PARTITION BY delivery_no, topic
      ORDER BY m.record_time DESC, partition_id DESC, msg_offset DESC) AS no
  FROM topic_messages m
  LEFT JOIN json_objects o USING (topic, partition_id, msg_offset)
  JOIN deliveries ON m.record_time < until
), commits AS (
  SELECT * FROM offset_commits JOIN deliveries ON committed_at < until
  QUALIFY row_number() OVER (PARTITION BY delivery_no, consumer_group, topic, partition_id
    ORDER BY committed_at DESC, committed_offset DESC NULLS LAST) = 1
), ends AS (
  SELECT delivery_no, topic, partition_id, max(msg_offset) + 1 AS high FROM messages GROUP BY ALL
), lags AS (
  SELECT delivery_no, check_name, check_type, topic, consumer_group, max_lag,
    sum(high - if(consumer_group <> '', greatest(committed_offset, 0), 0)) AS lag
  FROM runs
  LEFT JOIN ends USING (delivery_no, topic)
  LEFT JOIN commits USING (delivery_no, consumer_group, topic, partition_id)
  WHERE check_type = 'kafka_lag' GROUP BY ALL
), samples AS (
  SELECT r.*, no, partition_id || ':' || msg_offset AS place,
    no IS NOT NULL AND (found IS NULL OR NOT list_has_all(found, coalesce(required_fields, []))
      OR (forbid_extra IS TRUE AND NOT list_has_all(coalesce(required_fields, []), found))) AS bad
  FROM runs r LEFT JOIN messages m
    ON m.delivery_no = r.delivery_no AND m.topic = r.topic AND no <= coalesce(sample_size, 20)
  WHERE check_type = 'kafka_message_shape'
)
SELECT delivery_no, check_name, check_type,
  CASE WHEN topic IS NULL THEN 'error' WHEN count(no) = 0 THEN 'warn' WHEN bool_or(bad) THEN 'fail'
    ELSE 'pass' END AS status,
  if(topic IS NULL, NULL, count(*) FILTER (bad)) AS check_value,
  if(topic IS NULL, NULL, count(no)) AS sampled,
  if(topic IS NULL, NULL,
    coalesce(array_to_string((list(place ORDER BY no) FILTER (bad))[:3], ','), '')) AS examples
FROM samples GROUP BY delivery_no, check_name, check_type, topic
UNION ALL
SELECT delivery_no, check_name, check_type,
  CASE WHEN topic IS NULL THEN 'error' WHEN lag IS NULL THEN 'warn'
    WHEN consumer_group <> '' AND lag > max_lag THEN 'fail' ELSE 'pass' END,
  if(topic IS NULL, NULL, coalesce(lag, 0))::BIGINT, NULL, NULL
FROM lags
