SELECT layer AS layer_name, row_count, premium_total,
  row_count - (SELECT row_count FROM layer_totals WHERE layer = 'source') AS row_gap,
  premium_total - (SELECT premium_total FROM layer_totals WHERE layer = 'source') AS premium_gap,
  row_count = (SELECT row_count FROM layer_totals WHERE layer = 'source')
    AND premium_total = (SELECT premium_total FROM layer_totals WHERE layer = 'source') AS agrees
FROM layer_totals WHERE layer <> 'log'
