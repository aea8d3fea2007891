-- uses: current_customers, current_transactions
SELECT cohort_month, date_diff('month', cohort_month, timestamp)::INTEGER AS months_since_join, cohort_size,
    count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / cohort_size AS retention,
    sum(amount) AS total_amount
FROM current_transactions
JOIN (
    SELECT customer_id, date_trunc('month', join_date)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY date_trunc('month', join_date)) AS cohort_size
    FROM current_customers) ON customer_id = customer_id_trans
WHERE timestamp >= cohort_month
GROUP BY 1, 2, 3
