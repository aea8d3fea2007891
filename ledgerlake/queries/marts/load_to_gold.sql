-- uses: enriched_transactions, customer_segments, fraud_flags, comprehensive_metrics
SELECT 'gold_joined_transactions_customers_branches' AS table_name, 23 AS column_count, count(*) AS row_count,
    count(DISTINCT transaction_id) AS distinct_ids
FROM enriched_transactions
UNION ALL SELECT 'gold_customer_segments', 4, count(*), count(DISTINCT customer_id) FROM customer_segments
UNION ALL SELECT 'gold_fraud_flags', 5, count(*), count(DISTINCT transaction_id) FROM fraud_flags
UNION ALL
SELECT 'gold_comprehensive_aggregated', 12, count(*), count(DISTINCT customer_id_trans) FROM comprehensive_metrics
