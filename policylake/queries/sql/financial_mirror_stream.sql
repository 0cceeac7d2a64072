SELECT * EXCLUDE (record_time) FROM financial_mirror
