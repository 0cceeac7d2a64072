SELECT * FROM shape_results
