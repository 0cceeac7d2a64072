-- The rows of each layer, with their business time, premium and arrival.
SELECT 'source' AS layer, event_time, premium_amount, created_at AS arrived_at FROM financial_order
UNION ALL SELECT 'mirror', event_time, premium_amount, record_time FROM financial_mirror
UNION ALL SELECT 'log', event_time, premium_amount, ingested_at FROM current_events
UNION ALL SELECT 'purchases', event_time, premium_amount, ingested_at FROM current_purchases
UNION ALL SELECT 'enriched', p.event_time, p.premium_amount, max(greatest(ingested_at, record_time))
FROM current_purchases p JOIN financial_mirror USING (user_id, session_id)
GROUP BY p.event_time, user_id, session_id, p.premium_amount
