-- uses: current_customers, current_transactions, customer_segments, fraud_flags
SELECT c.customer_id, name, credit_score_category, activity.*,
    (SELECT channel FROM current_transactions WHERE customer_id_trans = c.customer_id AND channel IS NOT NULL
        GROUP BY channel ORDER BY count(*) DESC, channel LIMIT 1) AS main_channel,
    coalesce((SELECT string_agg(DISTINCT segment_name, ',' ORDER BY segment_name) FROM customer_segments s
        WHERE s.customer_id = c.customer_id), '') AS segments,
    coalesce((SELECT string_agg(DISTINCT flag_type, ',' ORDER BY flag_type)
        FROM fraud_flags JOIN current_transactions USING (transaction_id)
        WHERE customer_id_trans = c.customer_id), '') AS flag_types
FROM current_customers c, LATERAL (
    SELECT count(*) AS transaction_count, sum(amount) AS total_spent, min(timestamp) AS first_transaction,
        max(timestamp) AS last_transaction
    FROM current_transactions WHERE customer_id_trans = c.customer_id) activity
