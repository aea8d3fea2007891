-- uses: silver_customers, silver_transactions, silver_branches
-- uses: enriched_transactions, segments_at_clock, fraud_flags, comprehensive_metrics
SELECT 'bronze_customers' AS table_name, count(*) AS row_count FROM raw_customers
UNION ALL SELECT 'bronze_transactions', count(*) FROM raw_transactions
UNION ALL SELECT 'bronze_branches', count(*) FROM raw_branches
UNION ALL SELECT 'silver_customers', count(*) FROM silver_customers
UNION ALL SELECT 'silver_transactions', count(*) FROM silver_transactions
UNION ALL SELECT 'silver_branches', count(*) FROM silver_branches
UNION ALL SELECT 'gold_joined_transactions_customers_branches', count(*) FROM enriched_transactions
UNION ALL SELECT 'gold_customer_segments', count(*) FROM segments_at_clock
UNION ALL SELECT 'gold_fraud_flags', count(*) FROM fraud_flags
UNION ALL SELECT 'gold_comprehensive_aggregated', count(*) FROM comprehensive_metrics
