SELECT transaction_id,
    count(DISTINCT (customer_id_trans, branch_id_trans, channel, transaction_type, amount, currency, timestamp, status))
        AS versions,
    count(*) AS deliveries,
    concat_ws(',',
        CASE WHEN count(DISTINCT [customer_id_trans]) > 1 THEN 'customer_id_trans' END,
        CASE WHEN count(DISTINCT [branch_id_trans]) > 1 THEN 'branch_id_trans' END,
        CASE WHEN count(DISTINCT [channel]) > 1 THEN 'channel' END,
        CASE WHEN count(DISTINCT [transaction_type]) > 1 THEN 'transaction_type' END,
        CASE WHEN count(DISTINCT [amount]) > 1 THEN 'amount' END,
        CASE WHEN count(DISTINCT [currency]) > 1 THEN 'currency' END,
        CASE WHEN count(DISTINCT [timestamp]) > 1 THEN 'timestamp' END,
        CASE WHEN count(DISTINCT [status]) > 1 THEN 'status' END) AS differing_columns,
    min(extract_time_utc) AS first_seen, max(extract_time_utc) AS last_seen
FROM raw_transactions
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING versions > 1
