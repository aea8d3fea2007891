-- uses: current_transactions, current_branches
SELECT t.*, location
FROM current_transactions t JOIN current_branches ON branch_id = branch_id_trans
WHERE customer_id_trans IS NOT NULL AND location IS NOT NULL
