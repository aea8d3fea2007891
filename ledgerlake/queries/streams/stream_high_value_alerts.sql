SELECT * FROM (
    SELECT customer_id_trans, extract_time_utc AS reached_at,
        round(sum(sum(coalesce(amount, 0))) OVER so_far, 2) AS total_amount,
        (sum(count(*)) OVER so_far)::BIGINT AS row_count
    FROM (SELECT DISTINCT * FROM raw_transactions WHERE customer_id_trans IS NOT NULL)
    GROUP BY customer_id_trans, extract_time_utc
    WINDOW so_far AS (PARTITION BY customer_id_trans ORDER BY extract_time_utc))
WHERE total_amount > 10000
QUALIFY row_number() OVER (PARTITION BY customer_id_trans ORDER BY reached_at) = 1
