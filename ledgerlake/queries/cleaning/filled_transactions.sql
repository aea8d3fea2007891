SELECT coalesce(transaction_id, 'Unknown') AS transaction_id,
    coalesce(customer_id_trans, 'Unknown') AS customer_id_trans,
    coalesce(branch_id_trans, 'Unknown') AS branch_id_trans, coalesce(channel, 'Unknown') AS channel,
    coalesce(transaction_type, 'Unknown') AS transaction_type,
    if(amount IS NULL OR isnan(amount), 0, amount) AS amount, coalesce(currency, 'Unknown') AS currency,
    coalesce(timestamp, 'Unknown') AS timestamp, coalesce(status, 'Unknown') AS status, extract_time_utc
FROM raw_transactions
