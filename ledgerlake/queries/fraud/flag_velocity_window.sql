-- uses: current_transactions
SELECT 'F1002' AS flag_id, transaction_id, 'velocity_check' AS flag_type, 0.6::DOUBLE AS confidence_score,
    TIMESTAMP '2025-01-01 06:00:00' AS timestamp
FROM current_transactions t
WHERE customer_id_trans IS NOT NULL AND t.timestamp IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY customer_id_trans ORDER BY t.timestamp RANGE INTERVAL 24 HOUR PRECEDING) > 5
