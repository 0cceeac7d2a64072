-- The valid lines of the event files.
SELECT file_id, line_no, try_cast(f[1] AS TIMESTAMP) AS event_time, n[2] AS user_id,
  f[3] AS session_id, f[4] AS event_type, f[5] AS channel, coalesce(n[6], 0) AS premium_amount
FROM judged_lines WHERE feed = 'user_events' AND reason IS NULL
