SELECT (year(event_time) * 100 + month(event_time))::INTEGER AS event_month, count(*) AS row_count,
  count(DISTINCT user_id) AS user_count,
    coalesce(sum(premium_amount), 0)::DECIMAL(38, 0) AS premium_total,
  min(event_time) AS first_time, first(event_hash ORDER BY event_time, event_hash) AS first_hash,
  max(event_time) AS last_time, last(event_hash ORDER BY event_time, event_hash) AS last_hash
FROM current_events GROUP BY ALL
