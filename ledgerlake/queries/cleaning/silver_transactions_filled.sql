-- uses: filled_transactions as raw_transactions, silver_transactions
SELECT * FROM silver_transactions
