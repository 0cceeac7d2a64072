-- Every event message with its fields and, if it is invalid, the reason.
SELECT *, CASE
    WHEN NOT is_object THEN 'not_object'
    WHEN event_time IS NULL THEN 'event_time'
    WHEN user_id IS NULL THEN 'user_id'
    WHEN session_id IS NULL THEN 'session_id'
    WHEN event_type IS NULL THEN 'event_type'
    WHEN channel IS NULL AND list_contains(given, 'channel') THEN 'channel'
    WHEN premium_amount IS NULL AND list_contains(given, 'premium_amount') THEN 'premium_amount'
  END AS reason
FROM (
  SELECT partition_id, msg_offset, record_time, payload, is_object, given,
    CASE WHEN regexp_full_match(s['event_time'],
      '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
      AND s['event_time'] >= '0001' THEN try_cast(s['event_time'] AS TIMESTAMP) END AS event_time,
    n['user_id'] AS user_id, s['session_id'] AS session_id, s['event_type'] AS event_type,
    s['channel'] AS channel, n['premium_amount'] AS premium_amount
  FROM parsed_messages WHERE topic = 'user_events'
)
