SELECT *, epoch(latest_before - event_time)::BIGINT AS seconds_behind
FROM (
  SELECT partition_id, msg_offset, user_id, event_type, event_time,
    max(event_time) OVER (PARTITION BY partition_id, user_id ORDER BY msg_offset) AS latest_before
  FROM sent_events
) WHERE event_time < latest_before
