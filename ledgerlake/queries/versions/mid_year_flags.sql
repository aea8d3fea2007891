-- uses: mid_year_customers as raw_customers, mid_year_transactions as raw_transactions
-- uses: mid_year_branches as raw_branches, fraud_flags
SELECT * REPLACE (TIMESTAMP '2024-07-01 06:00:00' AS timestamp) FROM fraud_flags
