-- uses: customer_history, dated_customers
SELECT from_band, band AS to_band, count(*) AS moves, count(DISTINCT customer_id) AS customers,
    avg(change) AS mean_change, count(*) / sum(count(*)) OVER (PARTITION BY from_band) AS share_of_from
FROM (
    SELECT *, lag(band) OVER timeline AS from_band, credit_score::BIGINT - lag(credit_score) OVER timeline AS change
    FROM customer_history JOIN (SELECT DISTINCT credit_score, band FROM dated_customers) USING (credit_score)
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY version_no))
WHERE change <> 0
GROUP BY 1, 2
