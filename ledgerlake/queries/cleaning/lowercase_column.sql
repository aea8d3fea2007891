SELECT * REPLACE (lower(channel) AS channel) FROM raw_transactions
