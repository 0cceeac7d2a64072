WITH counts AS (
  SELECT date_trunc('hour', ingested_at) AS counted_hour, count(*) AS n FROM user_events
  GROUP BY ALL
), hours AS (
  SELECT DISTINCT counted_hour + to_days(unnest(range(8))::INTEGER) AS hour_start FROM counts
), weeks AS (
  SELECT hour_start, max(coalesce(n, 0)) FILTER (back = 0) AS row_count,
    quantile_disc(coalesce(n, 0), 0.5) FILTER (back > 0) AS baseline
  FROM (SELECT hour_start, unnest(range(8)) AS back FROM hours)
  LEFT JOIN counts ON counted_hour = hour_start - to_days(back::INTEGER) GROUP BY ALL
)
SELECT *, CASE WHEN baseline = 0 THEN 'no_baseline' WHEN row_count < baseline / 2 THEN 'low'
  WHEN row_count > baseline * 2 THEN 'high' ELSE 'normal' END AS verdict
FROM weeks
WHERE (row_count > 0 OR baseline > 0) AND hour_start <= (SELECT max(counted_hour) FROM counts)
