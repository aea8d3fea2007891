-- uses: mid_year_flags, fraud_flags
SELECT transaction_id, flag_id, flag_type, confidence_score, min(timestamp) AS first_flagged_at,
    max(timestamp) AS last_flagged_at, max(timestamp) = TIMESTAMP '2025-01-01 06:00:00' AS is_active
FROM (SELECT * FROM mid_year_flags UNION ALL SELECT * FROM fraud_flags)
WHERE transaction_id IS NOT NULL
GROUP BY ALL
