-- uses: located_transactions
SELECT 'F1003' AS flag_id, transaction_id, 'new_geolocation' AS flag_type, 0.8::DOUBLE AS confidence_score,
    TIMESTAMP '2025-01-01 06:00:00' AS timestamp
FROM (SELECT *, count(*) OVER (PARTITION BY customer_id_trans, location) AS visits FROM located_transactions)
QUALIFY dense_rank() OVER (PARTITION BY customer_id_trans ORDER BY visits DESC, location) > 1
