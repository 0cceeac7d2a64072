-- The valid event messages, repeats included, with their fingerprints.
SELECT * EXCLUDE (payload, is_object, given, reason),
  sha1(concat_ws('|', left(event_time::VARCHAR, 19), user_id, session_id, event_type)) AS event_hash
FROM judged_events WHERE reason IS NULL
