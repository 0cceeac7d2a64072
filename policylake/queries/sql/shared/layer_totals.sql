-- Size, premium and newest arrival of each layer, also of an empty one.
SELECT layer, count(event_time) AS row_count,
  coalesce(sum(premium_amount), 0)::DECIMAL(38, 0) AS premium_total, max(arrived_at) AS newest_at
FROM (VALUES ('source'), ('mirror'), ('log'), ('purchases'), ('enriched')) layers(layer)
LEFT JOIN layer_rows USING (layer) GROUP BY layer
