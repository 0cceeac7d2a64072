SELECT * EXCLUDE (payment_method, financial_id, installments_count) FROM wide_purchases
