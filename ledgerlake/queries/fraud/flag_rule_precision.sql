-- uses: current_transactions, rule_hits, verdicts
WITH judged AS (SELECT transaction_id, is_fraud FROM verdicts JOIN current_transactions USING (transaction_id))
SELECT * EXCLUDE (frauds), frauds - confirmed_flags AS missed_frauds,
    confirmed_flags / nullif(reviewed_flags, 0) AS precision_rate, confirmed_flags / nullif(frauds, 0) AS recall_rate
FROM (
    SELECT flag_id, confidence::DOUBLE AS confidence_score, count(is_fraud) AS reviewed_flags,
        count(*) FILTER (is_fraud) AS confirmed_flags, (SELECT count(*) FROM judged WHERE is_fraud) AS frauds
    FROM (VALUES ('F1001', 0.75), ('F1002', 0.6), ('F1003', 0.8), ('F1004', 0.95), ('F1005', 0.7))
        AS rules (flag_id, confidence)
    LEFT JOIN (SELECT * FROM rule_hits JOIN judged USING (transaction_id)) USING (flag_id)
    GROUP BY flag_id, confidence)
