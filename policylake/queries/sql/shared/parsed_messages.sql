-- Every message with its non-null fields: their names, the strings and the integers.
SELECT m.*, o.topic IS NOT NULL AS is_object, coalesce(f.given, []) AS given, f.s, f.n
FROM topic_messages m
LEFT JOIN json_objects o USING (topic, partition_id, msg_offset)
LEFT JOIN (
  SELECT topic, partition_id, msg_offset, list(field_name) AS given,
    map_from_entries(list((field_name, text))) AS s,
      map_from_entries(list((field_name, number))) AS n
  FROM json_fields WHERE NOT is_null GROUP BY ALL
) f USING (topic, partition_id, msg_offset)
