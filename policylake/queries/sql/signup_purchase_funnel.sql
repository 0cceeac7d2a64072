WITH signups AS (
  SELECT user_id, min(event_time) AS signup_at FROM user_events
  WHERE event_type = 'signup' GROUP BY ALL
), quotes AS (
  SELECT user_id, min(event_time) AS quote_at FROM user_events JOIN signups USING (user_id)
  WHERE event_type = 'quote_view' AND event_time >= signup_at GROUP BY ALL
), clicks AS (
  SELECT user_id, min(event_time) AS click_at FROM user_events JOIN quotes USING (user_id)
  WHERE event_type = 'click' AND event_time >= quote_at GROUP BY ALL
), purchases AS (
  SELECT user_id, min(event_time) AS purchase_at FROM user_events JOIN clicks USING (user_id)
  WHERE event_type = 'purchase' AND event_time >= click_at GROUP BY ALL
)
SELECT city, device_type, count(*) AS signed_up, count(quote_at) AS quoted,
  count(click_at) AS clicked, count(purchase_at) AS purchased,
  avg(floor(0.000001 * epoch_us(purchase_at - signup_at))) AS avg_seconds_to_purchase
FROM signups
LEFT JOIN quotes USING (user_id) LEFT JOIN clicks USING (user_id)
LEFT JOIN purchases USING (user_id) LEFT JOIN users USING (user_id)
GROUP BY ALL
