-- The newest stored version of each event, with its fingerprint.
SELECT *,
  sha1(concat_ws('|', left(event_time::VARCHAR, 19), user_id, session_id, event_type)) AS event_hash
FROM user_events
QUALIFY row_number() OVER (PARTITION BY event_time, user_id, session_id, event_type
  ORDER BY ingested_at DESC, premium_amount DESC NULLS LAST, channel DESC NULLS LAST) = 1
