-- uses: silver_transactions, silver_customers, silver_branches
SELECT transaction_id, customer_id_trans, branch_id_trans, amount, timestamp, extract_time_ist,
    CASE WHEN customer_id_trans IS NULL THEN 'missing'
        WHEN customer_id_trans IN (SELECT customer_id FROM silver_customers) THEN 'ok'
        ELSE 'unknown' END AS customer_match,
    CASE WHEN branch_id_trans IS NULL THEN 'missing'
        WHEN branch_id_trans IN (SELECT branch_id FROM silver_branches) THEN 'ok'
        ELSE 'unknown' END AS branch_match
FROM silver_transactions
WHERE customer_id_trans IN (SELECT customer_id FROM silver_customers) IS NOT TRUE
    OR branch_id_trans IN (SELECT branch_id FROM silver_branches) IS NOT TRUE
