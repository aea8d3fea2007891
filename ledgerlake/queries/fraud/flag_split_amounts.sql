-- uses: current_transactions
SELECT customer_id_trans, currency, transaction_type, timestamp::DATE AS transaction_date,
    count(*) AS transaction_count, round(sum(amount), 2) AS total_amount, max(amount) AS largest_amount
FROM current_transactions
WHERE customer_id_trans IS NOT NULL AND timestamp IS NOT NULL AND amount > 0 AND amount <= 10000
GROUP BY ALL HAVING total_amount > 10000
