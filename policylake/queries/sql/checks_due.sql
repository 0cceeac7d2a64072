SELECT *, last_run + to_seconds(interval_seconds) AS next_due,
  last_run IS NULL OR next_due <= '2025-11-09' AS is_due
FROM (
  SELECT check_name, coalesce(interval_seconds, 60) AS interval_seconds,
    (SELECT max(ts) FROM dq_results WHERE check_name = c.check_name AND ts <= '2025-11-09')
      AS last_run
  FROM dq_checks c
)
