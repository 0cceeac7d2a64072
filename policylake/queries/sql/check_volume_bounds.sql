SELECT * FROM volume_results
