-- uses: current_transactions, listed_customers
SELECT 'F1004' AS flag_id, transaction_id, 'watchlist_match' AS flag_type, 0.95::DOUBLE AS confidence_score,
    TIMESTAMP '2025-01-01 06:00:00' AS timestamp
FROM current_transactions JOIN listed_customers ON customer_id = customer_id_trans
