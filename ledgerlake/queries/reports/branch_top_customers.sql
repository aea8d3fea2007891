-- uses: current_transactions, current_customers, current_branches
SELECT branch_id, branch_name,
    (row_number() OVER (PARTITION BY branch_id ORDER BY total_spent DESC, customer_id))::INTEGER AS spend_rank,
    customer_id, customer_name, total_spent, transaction_count,
    transaction_count / sum(transaction_count) OVER (PARTITION BY branch_id) AS transaction_share
FROM (
    SELECT branch_id, b.name AS branch_name, customer_id, c.name AS customer_name,
        round(sum(coalesce(amount, 0)), 2) AS total_spent, count(*) AS transaction_count
    FROM current_transactions
    JOIN current_customers c ON customer_id = customer_id_trans
    JOIN current_branches b ON branch_id = branch_id_trans
    GROUP BY ALL)
QUALIFY spend_rank <= 10
