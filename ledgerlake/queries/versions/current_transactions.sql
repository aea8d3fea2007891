-- uses: timed_transactions
SELECT * EXCLUDE (event_time)
    REPLACE (lower(channel) AS channel, if(isfinite(amount), amount, NULL) AS amount, event_time AS timestamp)
FROM (
    SELECT * FROM timed_transactions
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY extract_time_utc DESC, customer_id_trans,
        branch_id_trans, channel, transaction_type, amount, currency, timestamp, status) = 1)
