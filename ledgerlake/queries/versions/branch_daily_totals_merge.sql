-- uses: current_transactions
SELECT branch_id_trans, timestamp::DATE AS transaction_date, count(*) AS transaction_count, sum(amount) AS total_amount
FROM current_transactions GROUP BY ALL
