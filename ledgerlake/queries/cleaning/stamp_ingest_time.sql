SELECT * REPLACE (TIMESTAMP '2025-01-01 06:00:00' AS extract_time_utc) FROM raw_transactions
