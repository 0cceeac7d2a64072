WITH runs AS (
  SELECT check_name, ts, CASE WHEN bool_or(status = 'error') THEN 'error'
    WHEN bool_or(status = 'fail') THEN 'fail'
    WHEN bool_or(status = 'warn') THEN 'warn' ELSE min(status) END AS outcome
  FROM dq_results GROUP BY ALL
), passed AS (
  SELECT *, max(ts) FILTER (outcome = 'pass') OVER (PARTITION BY check_name) AS passed_at FROM runs
)
SELECT check_name, bool_or(check_type IS NOT NULL) AS declared, max(ts) AS last_run,
  arg_max(outcome, ts) AS status, max(passed_at) AS last_pass,
  count(ts) FILTER (passed_at IS NULL OR ts > passed_at) AS runs_since_pass
FROM passed FULL JOIN dq_checks USING (check_name) GROUP BY ALL
