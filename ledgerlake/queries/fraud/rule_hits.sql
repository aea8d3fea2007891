-- uses: current_transactions, flag_velocity_window, flag_unusual_location, flag_watchlist_table, flag_amount_outlier
SELECT transaction_id, 'F1001' AS flag_id, 0.75::DOUBLE AS confidence_score
FROM current_transactions WHERE amount > 10000
UNION ALL SELECT transaction_id, flag_id, confidence_score FROM flag_velocity_window
UNION ALL SELECT transaction_id, flag_id, confidence_score FROM flag_unusual_location
UNION ALL SELECT transaction_id, flag_id, confidence_score FROM flag_watchlist_table
UNION ALL SELECT transaction_id, flag_id, confidence_score FROM flag_amount_outlier
