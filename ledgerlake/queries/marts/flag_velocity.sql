-- uses: enriched_transactions
SELECT 'F1002' AS flag_id, first(transaction_id ORDER BY e.timestamp NULLS LAST, transaction_id) AS transaction_id,
    'velocity_check' AS flag_type, 0.6::DOUBLE AS confidence_score, TIMESTAMP '2025-01-01 06:00:00' AS timestamp
FROM enriched_transactions e
WHERE e.transaction_id IS NOT NULL
GROUP BY customer_id_trans HAVING count(*) > 5
