SELECT * FROM order_problems
