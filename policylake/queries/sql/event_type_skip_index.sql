SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS row_count,
  count(DISTINCT event_type) AS type_count,
  if(type_count <= 8, string_agg(DISTINCT event_type, '|' ORDER BY event_type), NULL)
    AS event_types,
  type_count > 8 OR bool_or(event_type = 'signup') AS must_read_signup,
  type_count > 8 OR bool_or(event_type = 'purchase') AS must_read_purchase
FROM user_events GROUP BY hour_start
