-- When and through which channel each session began, and whether it led to a purchase.
SELECT user_id, session_id, min(event_time) AS started_at,
  bool_or(event_type = 'purchase') AS purchased,
  first(channel ORDER BY event_time, event_type) AS channel
FROM current_events GROUP BY ALL
