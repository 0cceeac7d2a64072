WITH paired AS (
  SELECT product_type, order_id, count(financial_id) AS financial_rows,
    count(insurer) > 0 AS has_product,
    product_type IN ('third', 'body', 'medical', 'fire') AS known,
    bool_or(f.user_id <> p.user_id OR f.session_id <> p.session_id) AS differs
  FROM financial_order f FULL JOIN product_rows p USING (product_type, order_id) GROUP BY ALL
)
SELECT * FROM (
  SELECT product_type, order_id, unnest([
    if(known, NULL, 'unknown_product'), if(known AND NOT has_product, 'no_product_row', NULL),
    if(financial_rows = 0, 'no_financial_row', NULL),
      if(financial_rows > 1, 'several_financial_rows', NULL),
    if(differs, 'buyer_differs', NULL)
  ]) AS issue, financial_rows FROM paired
) WHERE issue IS NOT NULL
