-- uses: current_transactions, rule_hits
SELECT transaction_id, customer_id_trans, string_agg(flag_id, ',' ORDER BY flag_id) AS flag_ids,
    count(*)::INTEGER AS flag_count, 1 - product(1 - confidence_score) AS risk_score
FROM current_transactions JOIN rule_hits USING (transaction_id)
GROUP BY ALL
