WITH runs AS (
  SELECT check_name, ts, bool_or(status IN ('fail', 'error')) AS bad FROM dq_results GROUP BY ALL
), series AS (
  SELECT *, count(*) FILTER (NOT bad) OVER in_order AS series_no, lead(ts) OVER in_order AS next_ts
  FROM runs WINDOW in_order AS (PARTITION BY check_name ORDER BY ts)
)
SELECT check_name, min(ts) AS started_at, max(ts) AS last_bad_at, count(*) AS bad_runs,
  last(next_ts ORDER BY ts) AS resolved_at,
    floor(0.000001 * epoch_us(resolved_at - started_at))::BIGINT AS open_seconds
FROM series WHERE bad GROUP BY check_name, series_no
