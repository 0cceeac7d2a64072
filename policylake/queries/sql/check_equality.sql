SELECT * FROM equality_results
