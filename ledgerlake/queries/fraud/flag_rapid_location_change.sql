-- uses: located_transactions
SELECT transaction_id, customer_id_trans, location, lag(transaction_id) OVER timeline AS previous_transaction_id,
    lag(location) OVER timeline AS previous_location,
    try_cast(date_diff('minute', lag(timestamp) OVER timeline, timestamp) AS INTEGER) AS minutes_apart
FROM located_transactions
WHERE timestamp IS NOT NULL
WINDOW timeline AS (PARTITION BY customer_id_trans ORDER BY timestamp, transaction_id)
QUALIFY minutes_apart <= 60 AND previous_location <> location
