SELECT * FROM wide_purchases
