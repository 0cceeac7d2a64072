SELECT * FROM freshness_results
