WITH quotes AS (
  SELECT * FROM current_events WHERE event_type = 'quote_view'
  QUALIFY row_number() OVER (PARTITION BY user_id, event_time ORDER BY session_id DESC) = 1
)
SELECT p.event_time, p.user_id, p.session_id, p.channel, p.premium_amount,
  q.event_time AS quote_time, q.session_id AS quote_session_id, q.channel AS quote_channel,
  floor(0.000001 * epoch_us(p.event_time - q.event_time))::BIGINT AS seconds_since_quote
FROM current_purchases p ASOF LEFT JOIN quotes q ON q.user_id = p.user_id
  AND q.event_time <= p.event_time
