SELECT *, total_premium::DOUBLE / nullif(total_insured, 0)::DOUBLE AS premium_rate
FROM (
  SELECT product_type, coalesce(vehicle_type, vehicle_make, plan_tier, property_type) AS segment,
    city,
    count(*) AS order_count, sum(premium_amount)::DECIMAL(38, 0) AS total_premium,
    sum(coalesce(coverage_amount, annual_limit,
      building_value::HUGEINT + contents_value))::DECIMAL(38, 0)
      AS total_insured
  FROM current_orders o JOIN product_rows USING (order_id, product_type)
  LEFT JOIN users u ON u.user_id = o.user_id GROUP BY ALL
)
