-- The outcome of each check on the fields of a topic's newest messages.
WITH ranked AS (
  SELECT topic, partition_id, msg_offset, CASE WHEN json_valid(o.payload)
    THEN json_keys(o.payload) END AS found,
    row_number() OVER (PARTITION BY topic ORDER BY m.record_time DESC, partition_id DESC,
      msg_offset DESC) AS no
  FROM topic_messages m LEFT JOIN json_objects o USING (topic, partition_id, msg_offset)
), judged AS (
  SELECT check_name, c.topic, no, partition_id || ':' || msg_offset AS place,
    no IS NOT NULL AND (found IS NULL OR NOT list_has_all(found, coalesce(required_fields, []))
      OR (forbid_extra IS TRUE AND NOT list_has_all(coalesce(required_fields, []), found))) AS bad
  FROM dq_checks c LEFT JOIN ranked r ON r.topic = c.topic AND no <= coalesce(sample_size, 20)
  WHERE check_type = 'kafka_message_shape'
)
SELECT check_name, if(topic IS NULL, NULL, count(no)) AS sampled,
  if(topic IS NULL, NULL, count(*) FILTER (bad)) AS check_value,
  CASE WHEN topic IS NULL THEN 'error' WHEN count(no) = 0 THEN 'warn' WHEN bool_or(bad) THEN 'fail'
    ELSE 'pass' END AS status,
  if(topic IS NULL, NULL,
    coalesce(array_to_string((list(place ORDER BY no) FILTER (bad))[:3], ','), '')) AS examples
FROM judged GROUP BY check_name, topic
