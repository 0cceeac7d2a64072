SELECT event_time, user_id, session_id, event_time + INTERVAL 1 HOUR AS deadline
FROM current_purchases p
WHERE NOT EXISTS (
  SELECT 1 FROM financial_order f
  WHERE f.user_id = p.user_id AND f.session_id = p.session_id
    AND abs(epoch(created_at - p.event_time)) <= 3600
)
