-- uses: timed_transactions
SELECT date_trunc('hour', event_time) AS window_start, lower(channel) AS channel, status,
    count(*) AS transaction_count, sum(amount) AS total_amount
FROM (SELECT DISTINCT * EXCLUDE (extract_time_utc) FROM timed_transactions WHERE event_time IS NOT NULL)
GROUP BY 1, 2, 3
