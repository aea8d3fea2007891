-- uses: current_transactions, customer_history, current_branches
SELECT transaction_id, customer_id_trans, timestamp, amount, version_no, h.name AS customer_name, address,
    credit_score, b.name AS branch_name, location
FROM current_transactions t
LEFT JOIN customer_history h ON customer_id = customer_id_trans AND valid_from <= t.timestamp
    AND t.timestamp < coalesce(valid_to, TIMESTAMP 'infinity')
LEFT JOIN current_branches b ON branch_id = branch_id_trans
