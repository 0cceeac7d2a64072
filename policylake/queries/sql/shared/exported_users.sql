-- The last valid line of each user in the export.
SELECT n[1] AS user_id, try_cast(f[2] AS DATE) AS signup_date, f[3] AS city, f[4] AS device_type
FROM judged_lines WHERE feed = 'users' AND reason IS NULL
QUALIFY row_number() OVER (PARTITION BY n[1] ORDER BY file_id DESC, line_no DESC) = 1
