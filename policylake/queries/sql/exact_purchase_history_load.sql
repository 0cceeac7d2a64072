SELECT * FROM wide_purchases SEMI JOIN financial_order USING (financial_id, event_time)
