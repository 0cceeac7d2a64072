SELECT user_id,
  CASE WHEN o.city IS NULL THEN 'added' WHEN n.city IS NULL THEN 'removed'
    ELSE 'changed' END AS change_kind,
  o.signup_date AS old_signup_date, n.signup_date AS new_signup_date, o.city AS old_city,
    n.city AS new_city,
  o.device_type AS old_device_type, n.device_type AS new_device_type
FROM users o FULL JOIN exported_users n USING (user_id)
WHERE (o.signup_date = n.signup_date AND o.city = n.city
  AND o.device_type = n.device_type) IS NOT TRUE
