SELECT p.transaction_id, pending_at,
    coalesce(s.status, if((SELECT max(extract_time_utc) FROM raw_transactions) > pending_at + INTERVAL 168 HOUR,
        'overdue', 'waiting')) AS outcome,
    s.extract_time_utc AS settled_at
FROM (
    SELECT transaction_id, min(extract_time_utc) AS pending_at FROM raw_transactions
    WHERE status = 'pending' AND transaction_id IS NOT NULL GROUP BY ALL) p
LEFT JOIN raw_transactions s ON s.transaction_id = p.transaction_id AND s.status IN ('completed', 'failed')
    AND s.extract_time_utc BETWEEN pending_at AND pending_at + INTERVAL 168 HOUR
QUALIFY row_number() OVER (PARTITION BY p.transaction_id ORDER BY s.extract_time_utc, s.status) = 1
