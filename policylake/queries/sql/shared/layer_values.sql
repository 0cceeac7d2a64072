-- The metrics 'rows' and 'premium' of each layer.
SELECT layer, 'rows' AS metric, row_count::DECIMAL(38, 0) AS value FROM layer_totals
UNION ALL SELECT layer, 'premium', premium_total FROM layer_totals
