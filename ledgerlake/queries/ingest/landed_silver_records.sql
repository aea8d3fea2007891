-- uses: bronze_transactions as raw_transactions, silver_transactions
SELECT * EXCLUDE (extract_time_ist) FROM silver_transactions
