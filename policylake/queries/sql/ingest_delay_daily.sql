WITH arrivals AS (
  SELECT 'user_events' AS stage, event_time, min(ingested_at) AS arrived_at
  FROM user_events GROUP BY event_time, user_id, session_id, event_type
  UNION ALL SELECT topic, event_time, created_at FROM source_rows
), days AS (
  SELECT stage, event_time::DATE AS event_day, count(*) AS row_count,
    list_sort(list(floor(0.000001 * epoch_us(arrived_at - event_time))::BIGINT)) AS delays
  FROM arrivals GROUP BY ALL
)
SELECT stage, event_day, row_count, delays[(50 * row_count + 99) // 100] AS p50_seconds,
  delays[(95 * row_count + 99) // 100] AS p95_seconds,
    delays[(99 * row_count + 99) // 100] AS p99_seconds,
  delays[row_count] AS max_seconds, len([delay FOR delay IN delays IF delay > 300]) AS over_target
FROM days
