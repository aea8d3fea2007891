-- uses: timed_transactions
SELECT *, CASE WHEN released_at = arrived_at THEN 'direct' WHEN released_at > arrived_at THEN 'released' ELSE 'held' END
    AS outcome
FROM (
    SELECT transaction_id, customer_id_trans, branch_id_trans, amount, event_time AS timestamp,
        extract_time_utc AS arrived_at,
        if(c.since IS NULL OR b.since IS NULL, NULL, greatest(extract_time_utc, c.since, b.since)) AS released_at
    FROM (SELECT DISTINCT * FROM timed_transactions)
    LEFT JOIN (SELECT customer_id, min(extract_time_utc) AS since FROM raw_customers GROUP BY ALL) c
        ON customer_id = customer_id_trans
    LEFT JOIN (SELECT branch_id, min(extract_time_utc) AS since FROM raw_branches GROUP BY ALL) b
        ON branch_id = branch_id_trans)
