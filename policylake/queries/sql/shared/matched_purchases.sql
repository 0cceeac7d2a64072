-- Each purchase that has an order, with the one that it takes.
SELECT * FROM order_candidates WHERE candidate_rank = 1
