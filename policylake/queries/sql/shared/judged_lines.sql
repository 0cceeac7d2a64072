-- Every CSV line after a header with its fields and, if it is invalid, the reason.
SELECT *, CASE
    WHEN len(f) IS DISTINCT FROM CASE feed WHEN 'users' THEN 4 ELSE 6 END THEN 'field_count'
    WHEN feed = 'users' THEN CASE
      WHEN n[1] IS NULL THEN 'user_id'
      WHEN NOT regexp_full_match(f[2], '\d{4}-\d\d-\d\d') OR f[2] < '0001'
        OR try_cast(f[2] AS DATE) IS NULL THEN 'signup_date'
      WHEN length(f[3]) > 64 THEN 'city'
      WHEN length(f[4]) > 32 THEN 'device_type' END
    WHEN NOT regexp_full_match(f[1], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
      OR f[1] < '0001'
      OR try_cast(f[1] AS TIMESTAMP) IS NULL THEN 'event_time'
    WHEN n[2] IS NULL THEN 'user_id'
    WHEN n[6] IS NULL AND f[6] <> '' THEN 'premium_amount'
  END AS reason
FROM (
  SELECT *, [CASE WHEN regexp_full_match(x, '-?\d+') THEN try_cast(x AS BIGINT) END FOR x IN f] AS n
  FROM (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
        CASE WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END
        FOR x IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
      ] END AS f
    FROM csv_lines WHERE line_no <> 1 AND feed IN ('users', 'user_events')
  )
)
