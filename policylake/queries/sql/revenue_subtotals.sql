SELECT event_month, grain, if(contains(grain, 'channel'), channel, NULL) AS channel,
  if(contains(grain, 'city'), city, NULL) AS city, count(*) AS purchases,
    count(DISTINCT user_id) AS buyers,
  sum(premium_amount)::BIGINT AS total_premium, avg(premium_amount) AS avg_premium
FROM (SELECT *, unnest(['channel_city', 'channel', 'city', 'total']) AS grain
FROM current_purchases)
GROUP BY 1, 2, 3, 4
