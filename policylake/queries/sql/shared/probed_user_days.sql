-- For each user with a failed payment and each day with events, whether the user has one.
SELECT user_id, event_day, EXISTS (
    SELECT 1 FROM user_events e WHERE e.user_id = probes.user_id AND e.event_time::DATE = event_day
  ) AS is_present
FROM (SELECT DISTINCT user_id FROM financial_order WHERE payment_status = 'failed') probes,
  (SELECT DISTINCT event_time::DATE AS event_day FROM user_events)
