SELECT product_type, order_id, user_id, session_id, event_time, s['insurer'] AS insurer, created_at,
  if(product_type = 'third', s['vehicle_type'], NULL) AS vehicle_type,
  if(product_type = 'third', s['vehicle_usage'], NULL) AS vehicle_usage,
  if(product_type = 'third', n['no_claim_discount_pct'], NULL)::INTEGER AS no_claim_discount_pct,
  if(product_type IN ('third', 'body'), n['coverage_amount'], NULL) AS coverage_amount,
  if(product_type = 'body', s['vehicle_make'], NULL) AS vehicle_make,
  if(product_type = 'body', s['vehicle_model'], NULL) AS vehicle_model,
  if(product_type = 'body', n['vehicle_year'], NULL)::INTEGER AS vehicle_year,
  if(product_type = 'body', n['has_natural_disaster_cover'], NULL)::INTEGER
    AS has_natural_disaster_cover,
  if(product_type = 'medical', s['plan_tier'], NULL) AS plan_tier,
  if(product_type = 'medical', n['num_insured'], NULL)::INTEGER AS num_insured,
  if(product_type = 'medical', n['has_dental'], NULL)::INTEGER AS has_dental,
  if(product_type = 'medical', n['has_vision'], NULL)::INTEGER AS has_vision,
  if(product_type = 'medical', n['annual_limit'], NULL) AS annual_limit,
  if(product_type = 'fire', s['property_type'], NULL) AS property_type,
  if(product_type = 'fire', n['property_area_m2'], NULL) AS property_area_m2,
  if(product_type = 'fire', n['building_value'], NULL) AS building_value,
  if(product_type = 'fire', n['contents_value'], NULL) AS contents_value
FROM mirrored_rows WHERE topic <> 'financial_order'
