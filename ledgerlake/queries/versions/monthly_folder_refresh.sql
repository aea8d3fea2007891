-- uses: silver_transactions
SELECT coalesce(strftime(timestamp, '%Y-%m'), 'unknown') AS transaction_month, count(*) AS row_count,
    count(*) FILTER (extract_time_ist >= TIMESTAMP '2024-12-01 11:30:00') AS added_rows, sum(amount) AS total_amount
FROM silver_transactions GROUP BY ALL
