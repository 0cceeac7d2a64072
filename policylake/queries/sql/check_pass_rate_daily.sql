SELECT check_name, ts::DATE AS run_day, count(*) AS runs,
  count(*) FILTER (status = 'pass') AS passes, count(*) FILTER (status = 'warn') AS warns,
  count(*) FILTER (status = 'fail') AS fails, count(*) FILTER (status = 'error') AS errors,
  passes / runs AS pass_rate, avg(check_value) FILTER (NOT isnan(check_value)) AS avg_value,
  max(check_value) FILTER (NOT isnan(check_value)) AS max_value, avg(duration_ms) AS avg_duration_ms
FROM dq_results GROUP BY check_name, run_day
