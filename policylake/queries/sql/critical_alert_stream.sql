WITH runs AS (
  SELECT check_name, ts, bool_or(status IN ('fail', 'error')) AS bad
  FROM dq_results WHERE severity = 'critical' GROUP BY ALL
), turns AS (
  SELECT * FROM runs QUALIFY bad <> lag(bad, 1, false) OVER (PARTITION BY check_name ORDER BY ts)
)
SELECT check_name, ts, if(bad, 'raised', 'cleared') AS alert,
  (row_number() OVER (PARTITION BY check_name ORDER BY ts) + 1) // 2 AS alert_no
FROM turns
