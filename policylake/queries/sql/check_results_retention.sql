SELECT *, (year(ts) * 100 + month(ts))::INTEGER AS result_month FROM dq_results
WHERE ts >= '2025-10-10'
