SELECT * FROM raw_branches WHERE extract_time_utc = TIMESTAMP '2024-07-01 06:00:00'
