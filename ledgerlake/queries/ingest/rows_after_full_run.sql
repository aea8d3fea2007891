-- uses: bronze_customers as raw_customers, bronze_transactions as raw_transactions, bronze_branches as raw_branches
-- uses: silver_customers, silver_transactions, silver_branches, enriched_transactions, customer_segments, fraud_flags
-- Amounts of 0.0 and -0.0 are equal, and DISTINCT keeps either, so both have to give the same text.
SELECT 'bronze_customers' AS table_name, to_json(r)::VARCHAR AS content FROM raw_customers r
UNION ALL SELECT 'bronze_transactions', to_json(r)
    FROM (SELECT * REPLACE (if(amount = 0, 0, amount) AS amount) FROM raw_transactions) r
UNION ALL SELECT 'bronze_branches', to_json(r) FROM raw_branches r
UNION ALL SELECT 'silver_customers', to_json(r) FROM silver_customers r
UNION ALL SELECT 'silver_transactions', to_json(r)
    FROM (SELECT * REPLACE (if(amount = 0, 0, amount) AS amount) FROM silver_transactions) r
UNION ALL SELECT 'silver_branches', to_json(r) FROM silver_branches r
UNION ALL SELECT 'gold_joined_transactions_customers_branches', to_json(r)
    FROM (SELECT * REPLACE (if(amount = 0, 0, amount) AS amount) FROM enriched_transactions) r
UNION ALL SELECT 'gold_customer_segments', to_json(r) FROM customer_segments r
UNION ALL SELECT 'gold_fraud_flags', to_json(r) FROM fraud_flags r
