-- uses: current_transactions
SELECT transaction_id, customer_id_trans, timestamp, amount, lag(timestamp) OVER timeline AS previous_timestamp,
    (timestamp::DATE - (lag(timestamp) OVER timeline)::DATE)::INTEGER AS idle_days
FROM current_transactions
WHERE customer_id_trans IS NOT NULL AND timestamp IS NOT NULL
WINDOW timeline AS (PARTITION BY customer_id_trans ORDER BY timestamp, transaction_id)
QUALIFY previous_timestamp::DATE < timestamp::DATE - INTERVAL 3 MONTH
