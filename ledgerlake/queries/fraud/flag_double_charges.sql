-- uses: current_transactions
SELECT transaction_id, customer_id_trans, amount, lag(transaction_id) OVER alike AS previous_transaction_id,
    try_cast(date_diff('minute', lag(timestamp) OVER alike, timestamp) AS INTEGER) AS minutes_apart
FROM current_transactions
WHERE customer_id_trans IS NOT NULL AND amount IS NOT NULL AND timestamp IS NOT NULL
WINDOW alike AS (PARTITION BY customer_id_trans, amount, currency, transaction_type ORDER BY timestamp, transaction_id)
QUALIFY minutes_apart <= 5
