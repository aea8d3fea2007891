-- uses: enriched_transactions
SELECT flag_id, transaction_id, flag_type, confidence::DOUBLE AS confidence_score,
    TIMESTAMP '2025-01-01 06:00:00' AS timestamp
FROM (
    SELECT transaction_id, 'F1001' AS flag_id, 'unusual_amount' AS flag_type, 0.75 AS confidence
    FROM enriched_transactions WHERE amount > 10000
    UNION ALL
    SELECT transaction_id, 'F1003', 'new_geolocation', 0.8
    FROM enriched_transactions WHERE location <> 'usual_location'
    UNION ALL
    SELECT transaction_id, 'F1004', 'watchlist_match', 0.95
    FROM enriched_transactions WHERE customer_name IN ('Watchlisted Name 1', 'Watchlisted Name 2')
    UNION ALL
    SELECT transaction_id, 'F1005', 'pattern_anomaly', 0.7
    FROM enriched_transactions WHERE transaction_type = 'suspicious')
