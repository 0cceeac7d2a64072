SELECT * FROM lag_results
