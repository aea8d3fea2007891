-- uses: bronze_customers as raw_customers, bronze_transactions as raw_transactions, bronze_branches as raw_branches
-- uses: silver_customers, silver_transactions, enriched_transactions, fraud_flags, customer_segments
WITH old AS (
    SELECT flag_type AS rule, transaction_id AS id FROM fraud_flags
    UNION ALL SELECT segment_name, customer_id FROM customer_segments
), new AS (
    SELECT * FROM old WHERE rule IN ('pattern_anomaly', 'New_User', 'Inactive')
    UNION ALL SELECT 'unusual_amount', transaction_id FROM enriched_transactions WHERE amount > 5000
    UNION ALL SELECT 'new_geolocation', transaction_id FROM enriched_transactions WHERE location <> 'Usual_Location'
    UNION ALL SELECT 'watchlist_match', transaction_id FROM enriched_transactions
        WHERE customer_name IN (SELECT listed_name FROM watchlist)
    UNION ALL SELECT 'velocity_check', first(transaction_id ORDER BY e.timestamp NULLS LAST, transaction_id)
        FROM enriched_transactions e WHERE transaction_id IS NOT NULL GROUP BY customer_id_trans HAVING count(*) > 20
    UNION ALL SELECT 'High_Value', customer_id_trans FROM silver_transactions
        GROUP BY customer_id_trans HAVING round(sum(amount), 2) > 25000
    UNION ALL SELECT 'Credit_Risk', customer_id FROM silver_customers WHERE credit_score < 650
    UNION ALL SELECT 'Loyal', customer_id FROM silver_customers WHERE join_date < DATE '2025-01-01' - 1095
)
SELECT rule_name,
    (SELECT count(*) FROM old WHERE rule = rule_name) AS rows_before,
    (SELECT count(*) FROM new WHERE rule = rule_name) AS rows_after,
    (SELECT count(id) FROM (FROM new EXCEPT FROM old) WHERE rule = rule_name) AS ids_added,
    (SELECT count(id) FROM (FROM old EXCEPT FROM new) WHERE rule = rule_name) AS ids_removed,
    (SELECT max(extract_time_utc) + INTERVAL 1 HOUR FROM raw_transactions) AS loaded_at
FROM unnest([
    'unusual_amount', 'velocity_check', 'new_geolocation', 'watchlist_match', 'pattern_anomaly',
    'High_Value', 'New_User', 'Inactive', 'Credit_Risk', 'Loyal']) rules(rule_name)
