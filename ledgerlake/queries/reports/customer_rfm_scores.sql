-- uses: current_transactions
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM (
    SELECT customer_id_trans, (DATE '2025-01-01' - max(timestamp)::DATE)::INTEGER AS recency_days,
        count(*) AS frequency, round(sum(coalesce(amount, 0)), 2) AS monetary
    FROM current_transactions
    WHERE customer_id_trans IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY ALL)
