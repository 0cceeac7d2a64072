SELECT * FROM (
  SELECT financial_id, order_id, product_type, premium_amount < 0 AS premium_negative,
    tax_amount <> premium_amount::HUGEINT * 9 // 100 AS tax_wrong,
    discount_amount::HUGEINT * 100 NOT BETWEEN least(0, premium_amount::HUGEINT * 15)
      AND greatest(0, premium_amount::HUGEINT * 15) AS discount_wrong,
    final_amount <> premium_amount::HUGEINT + tax_amount - discount_amount AS final_wrong,
    NOT (installments_count = 1
      OR (payment_method = 'installments' AND installments_count IN (3, 6, 12)))
      AS installments_wrong
  FROM financial_order
) WHERE premium_negative OR tax_wrong OR discount_wrong OR final_wrong OR installments_wrong
