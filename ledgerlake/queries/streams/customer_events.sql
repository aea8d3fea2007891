-- uses: timed_transactions
SELECT DISTINCT customer_id_trans, transaction_id, event_time
FROM timed_transactions
WHERE customer_id_trans IS NOT NULL AND transaction_id IS NOT NULL AND event_time IS NOT NULL
