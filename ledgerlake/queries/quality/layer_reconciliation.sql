-- uses: silver_transactions, unmatched_transactions, enriched_transactions
SELECT extract_time_utc, bronze.n AS bronze_rows, bronze.n - silver.n AS duplicate_rows, silver.n AS silver_rows,
    coalesce(lost.n, 0) AS unmatched_rows, coalesce(gold.n, 0) - silver.n + coalesce(lost.n, 0) AS extra_rows,
    coalesce(gold.n, 0) AS gold_rows, coalesce(silver.amount, 0) AS silver_amount,
    coalesce(lost.amount, 0) AS unmatched_amount, coalesce(gold.amount, 0) AS gold_amount
FROM (
    SELECT extract_time_utc, extract_time_utc + INTERVAL 330 MINUTE AS extract_time_ist, count(*) AS n
    FROM raw_transactions GROUP BY ALL) bronze
JOIN (SELECT extract_time_ist, count(*) AS n, sum(amount) AS amount FROM silver_transactions GROUP BY ALL) silver
    USING (extract_time_ist)
LEFT JOIN (SELECT extract_time_ist, count(*) AS n, sum(amount) AS amount FROM unmatched_transactions GROUP BY ALL) lost
    USING (extract_time_ist)
LEFT JOIN (
    SELECT transaction_extract_time_ist AS extract_time_ist, count(*) AS n, sum(amount) AS amount
    FROM enriched_transactions GROUP BY ALL) gold
    USING (extract_time_ist)
