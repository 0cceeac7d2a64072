SELECT e.event_time, user_id, session_id, financial_id, order_id, product_type,
  min(greatest(ingested_at, created_at)) AS matched_at
FROM user_events e JOIN financial_order USING (user_id, session_id)
WHERE event_type = 'purchase' AND abs(epoch(created_at - ingested_at)) <= 3600
GROUP BY ALL
