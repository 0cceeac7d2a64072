-- What the warehouse checks measure after a first load. The mirror refuses negative premiums.
WITH ordered AS (
  SELECT * FROM filed_events WHERE event_type = 'purchase'
), mirrored AS (
  SELECT * FROM ordered WHERE premium_amount >= 0
), logged AS (
  SELECT * FROM filed_events
  QUALIFY row_number() OVER (PARTITION BY event_time, user_id, session_id, event_type
    ORDER BY file_id DESC, line_no DESC) = 1
), unmatched AS (
  SELECT * FROM logged ANTI JOIN mirrored USING (user_id, session_id) WHERE event_type = 'purchase'
)
SELECT
  0 AS event_message_fields,
  (SELECT count(*) FROM filed_events) AS event_topic_volume,
  (SELECT count(*) FROM logged) AS event_log_volume,
  (SELECT count(*) FROM ordered WHERE premium_amount < 0) AS mirror_keeps_rows,
  (SELECT -sum(least(premium_amount, 0)) FROM ordered) AS mirror_keeps_premium,
  (SELECT count(*) FROM unmatched) AS wide_table_keeps_rows,
  (SELECT abs(coalesce(sum(premium_amount), 0)) FROM unmatched) AS wide_table_keeps_premium,
  count(*) - (SELECT count(*) FROM unmatched) AS wide_table_volume,
  abs(sum(premium_amount) - (SELECT sum(premium_amount) FROM mirrored))
    AS orders_match_logged_premium
FROM logged WHERE event_type = 'purchase'
