-- uses: enriched_transactions
SELECT branch_id_trans, branch_name, sum(amount) AS total_branch_revenue,
    count(transaction_id) AS total_branch_transactions
FROM enriched_transactions GROUP BY ALL
