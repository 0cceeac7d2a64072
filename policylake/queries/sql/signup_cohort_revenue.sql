SELECT cohort_month, date_diff('month', cohort_month, event_time::DATE)::INTEGER AS months_since,
  cohort_size,
  count(DISTINCT user_id) AS buyers, count(*) AS purchases,
  coalesce(sum(premium_amount), 0)::BIGINT AS total_premium, buyers / cohort_size AS buyer_share
FROM current_purchases JOIN (
  SELECT user_id, date_trunc('month', signup_date)::DATE AS cohort_month,
    count(*) OVER (PARTITION BY cohort_month) AS cohort_size
  FROM users
) USING (user_id)
GROUP BY cohort_month, months_since, cohort_size
