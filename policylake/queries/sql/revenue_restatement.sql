WITH reported AS (
  SELECT * FROM user_events WHERE ingested_at < event_time::DATE + INTERVAL 1 DAY
  QUALIFY row_number() OVER (PARTITION BY event_time, user_id, session_id, event_type
    ORDER BY ingested_at DESC, premium_amount DESC NULLS LAST) = 1
)
SELECT event_time::DATE AS event_day, count(r.ingested_at) AS reported_count,
  coalesce(sum(r.premium_amount), 0)::BIGINT AS reported_premium, count(*) AS final_count,
  coalesce(sum(p.premium_amount), 0)::BIGINT AS final_premium,
  count(r.ingested_at) FILTER (r.premium_amount IS DISTINCT FROM p.premium_amount) AS restated
FROM current_purchases p LEFT JOIN reported r USING (event_time, user_id, session_id, event_type)
GROUP BY ALL
