-- uses: customer_events
WITH marked AS (
    SELECT *, coalesce(event_time > INTERVAL 30 MINUTE
        + lag(event_time) OVER (PARTITION BY customer_id_trans ORDER BY event_time), true) AS opens
    FROM customer_events
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY customer_id_trans ORDER BY event_time) AS session FROM marked
)
SELECT customer_id_trans, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS transaction_count
FROM numbered GROUP BY customer_id_trans, session
