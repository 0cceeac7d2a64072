SELECT user_id, count(*) AS event_count, min(event_time) AS first_seen,
  max(event_time) AS last_seen,
  count(*) FILTER (event_type = 'purchase') AS purchases,
  coalesce(sum(premium_amount) FILTER (event_type = 'purchase'), 0)::BIGINT AS purchase_premium,
  bool_or(event_type = 'signup') AS has_signup
FROM current_events ANTI JOIN users USING (user_id) GROUP BY ALL
