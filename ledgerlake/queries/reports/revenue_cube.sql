-- uses: current_transactions
SELECT currency, grouping(branch_id_trans, channel, transaction_month)::INTEGER AS rollup_level, branch_id_trans,
    channel, transaction_month, count(*) AS transaction_count, count(DISTINCT customer_id_trans) AS customer_count,
    sum(amount) AS revenue
FROM (SELECT *, date_trunc('month', timestamp)::DATE AS transaction_month FROM current_transactions)
GROUP BY currency, CUBE (branch_id_trans, channel, transaction_month)
