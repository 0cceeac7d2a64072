SELECT partition_id, msg_offset, user_id, event_time, window_start, horizon,
  epoch(horizon - event_time)::BIGINT AS seconds_behind, premium_amount
FROM (
  SELECT *, max(event_time) OVER (ORDER BY time_bucket(INTERVAL 10 SECOND, record_time)
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING) - INTERVAL 1 HOUR AS horizon
  FROM sent_purchases
) WHERE window_start + INTERVAL 1 HOUR <= horizon
