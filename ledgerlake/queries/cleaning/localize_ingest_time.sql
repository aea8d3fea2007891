SELECT * EXCLUDE (extract_time_utc), extract_time_utc + INTERVAL 330 MINUTE AS extract_time_ist FROM raw_transactions
