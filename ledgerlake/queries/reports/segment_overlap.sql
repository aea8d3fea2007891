-- uses: customer_segments, silver_transactions
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY segment_name) AS size
    FROM (SELECT DISTINCT customer_id, segment_name FROM customer_segments WHERE customer_id IS NOT NULL)
)
SELECT a.segment_name AS segment_a, b.segment_name AS segment_b, count(*) AS customers,
    count(*) / any_value(a.size) AS share_of_a, sum(amount) AS total_amount
FROM members a
JOIN members b USING (customer_id)
LEFT JOIN (SELECT customer_id_trans AS customer_id, sum(amount) AS amount FROM silver_transactions GROUP BY ALL)
    USING (customer_id)
GROUP BY ALL
