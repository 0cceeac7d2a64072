SELECT user_id, session_id, min(event_time) AS started_at, max(event_time) AS ended_at,
  first(channel ORDER BY event_time, event_type) AS entry_channel,
  last(event_type ORDER BY event_time, event_type) AS exit_type, count(*) AS event_count,
  count(*) FILTER (event_type = 'quote_view') AS quotes,
    count(*) FILTER (event_type = 'click') AS clicks,
  count(*) FILTER (event_type = 'purchase') AS purchases,
  coalesce(sum(premium_amount) FILTER (event_type = 'purchase'), 0)::BIGINT AS purchase_premium
FROM current_events GROUP BY ALL
