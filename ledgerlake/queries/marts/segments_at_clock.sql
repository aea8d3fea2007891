-- uses: silver_transactions, silver_customers
-- The statement that uses this one supplies run_clock.
SELECT customer_id_trans AS customer_id, 'High_Value' AS segment_name,
    'Customers with high transaction volume' AS segment_description, clock AS last_update
FROM silver_transactions, run_clock GROUP BY ALL HAVING round(sum(amount), 2) > 10000
UNION ALL
SELECT customer_id_trans, 'Inactive', 'No transactions in last 90 days', clock
FROM silver_transactions, run_clock GROUP BY ALL HAVING max(timestamp) < any_value(clock)::DATE - INTERVAL 3 MONTH
UNION ALL
SELECT customer_id, 'New_User', 'Customers who joined in last 30 days', clock
FROM silver_customers, run_clock WHERE join_date >= clock::DATE - INTERVAL 1 MONTH
UNION ALL
SELECT customer_id, 'Credit_Risk', 'Customers with low credit scores', clock
FROM silver_customers, run_clock WHERE credit_score < 600
UNION ALL
SELECT customer_id, 'Loyal', 'Consistent activity for over 5 years', clock
FROM silver_customers, run_clock WHERE join_date < clock::DATE - 1825
