-- uses: enriched_transactions
SELECT customer_id_trans, customer_name, sum(amount) AS total_spent, avg(amount) AS average_transaction_value,
    count(transaction_id) AS transaction_count, avg(amount) * count(transaction_id) AS cltv
FROM enriched_transactions GROUP BY ALL
