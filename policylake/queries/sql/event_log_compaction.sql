SELECT * EXCLUDE (event_hash) FROM current_events JOIN (
  SELECT event_time, user_id, session_id, event_type,
    count(*) AS stored_rows, min(ingested_at) AS first_ingested_at
  FROM user_events GROUP BY ALL
) USING (event_time, user_id, session_id, event_type)
