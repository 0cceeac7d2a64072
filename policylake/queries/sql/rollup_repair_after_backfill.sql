WITH states AS (
  SELECT false AS is_new, event_time, user_id, channel, premium_amount FROM current_purchases
  UNION ALL SELECT true, event_time, user_id, channel, premium_amount
  FROM current_purchases ANTI JOIN replayed_events
    USING (event_time, user_id, session_id, event_type)
  UNION ALL SELECT true, event_time, user_id, channel, premium_amount
  FROM replayed_events WHERE event_type = 'purchase'
), totals AS (
  SELECT date_trunc('hour', event_time) AS window_start, channel, city,
    count(*) FILTER (NOT is_new) AS old_count, count(*) FILTER (is_new) AS new_count,
    coalesce(sum(premium_amount) FILTER (NOT is_new), 0)::BIGINT AS old_premium,
    coalesce(sum(premium_amount) FILTER (is_new), 0)::BIGINT AS new_premium
  FROM states LEFT JOIN users USING (user_id) GROUP BY ALL
)
SELECT window_start, channel, city,
  CASE WHEN old_count = 0 THEN 'insert' WHEN new_count = 0 THEN 'delete'
    ELSE 'update' END AS merge_action,
  old_count, new_count, old_premium, new_premium
FROM totals WHERE old_count <> new_count OR old_premium <> new_premium
