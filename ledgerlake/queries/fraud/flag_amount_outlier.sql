-- uses: current_transactions
SELECT 'F1005' AS flag_id, transaction_id, 'pattern_anomaly' AS flag_type, 0.7::DOUBLE AS confidence_score,
    TIMESTAMP '2025-01-01 06:00:00' AS timestamp
FROM current_transactions t
WHERE customer_id_trans IS NOT NULL AND amount IS NOT NULL
WINDOW earlier AS (PARTITION BY customer_id_trans ORDER BY t.timestamp NULLS LAST, transaction_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier >= 5 AND amount > avg(amount) OVER earlier + 3 * stddev_samp(amount) OVER earlier
