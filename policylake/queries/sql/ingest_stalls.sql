WITH arrivals AS (
  SELECT 'log' AS stage, ingested_at AS silent_from FROM user_events
  UNION SELECT 'source', created_at FROM financial_order
  UNION SELECT 'topic:' || topic, record_time FROM topic_messages
), pauses AS (
  SELECT *, lead(silent_from, 1, TIMESTAMP '2025-11-09')
    OVER (PARTITION BY stage ORDER BY silent_from) AS silent_until
  FROM arrivals WHERE silent_from < '2025-11-09'
)
SELECT *, floor(0.000001 * epoch_us(silent_until - silent_from))::BIGINT AS silent_seconds,
  silent_until = '2025-11-09' AS ongoing
FROM pauses WHERE epoch(silent_until - silent_from) > 300
