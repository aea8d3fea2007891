-- uses: current_transactions
WITH days AS (
    SELECT branch_id_trans, timestamp::DATE AS transaction_date, count(*) AS transaction_count,
        sum(coalesce(amount, 0)) AS revenue
    FROM current_transactions WHERE branch_id_trans IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL
)
SELECT d.*, sum(e.revenue) FILTER (e.transaction_date >= d.transaction_date - 6) / 7 AS average_7_days,
    sum(e.revenue) FILTER (e.transaction_date >= date_trunc('month', d.transaction_date)) AS month_to_date,
    coalesce(sum(e.revenue) FILTER (e.transaction_date = d.transaction_date - 7), 0) AS week_before
FROM days d
JOIN days e ON e.branch_id_trans = d.branch_id_trans
    AND e.transaction_date BETWEEN d.transaction_date - 31 AND d.transaction_date
GROUP BY ALL
