-- uses: timed_transactions
SELECT transaction_id, customer_id_trans, branch_id_trans, lower(channel) AS channel, transaction_type, amount,
    currency, event_time AS timestamp, status, extract_time_utc + INTERVAL 330 MINUTE AS extract_time_ist
FROM (SELECT DISTINCT * FROM timed_transactions)
