SELECT *, source_rows = mirror_rows AND mirror_rows = purchases_rows
  AND purchases_rows = enriched_rows
  AND source_premium = mirror_premium AND mirror_premium = purchases_premium
  AND purchases_premium = enriched_premium AS agrees
FROM (
  SELECT event_time::DATE AS event_day,
    count(*) FILTER (layer = 'source') AS source_rows,
    coalesce(sum(premium_amount) FILTER (layer = 'source'), 0)::DECIMAL(38, 0) AS source_premium,
    count(*) FILTER (layer = 'mirror') AS mirror_rows,
    coalesce(sum(premium_amount) FILTER (layer = 'mirror'), 0)::DECIMAL(38, 0) AS mirror_premium,
    count(*) FILTER (layer = 'purchases') AS purchases_rows,
    coalesce(sum(premium_amount) FILTER (layer = 'purchases'), 0)::DECIMAL(38, 0)
      AS purchases_premium,
    count(*) FILTER (layer = 'enriched') AS enriched_rows,
    coalesce(sum(premium_amount) FILTER (layer = 'enriched'), 0)::DECIMAL(38, 0) AS enriched_premium
  FROM layer_rows WHERE layer <> 'log' GROUP BY ALL
)
