-- uses: current_customers, tidy_customer_addresses
SELECT state, count(*) AS customers,
    count(*) FILTER (credit_score_category = 'very poor') AS very_poor,
    count(*) FILTER (credit_score_category = 'poor') AS poor,
    count(*) FILTER (credit_score_category = 'fair') AS fair,
    count(*) FILTER (credit_score_category = 'good') AS good,
    count(*) FILTER (credit_score_category = 'excellent') AS excellent,
    count(*) FILTER (credit_score IS NULL) AS unscored, avg(credit_score) AS average_score
FROM current_customers LEFT JOIN tidy_customer_addresses USING (customer_id, address)
GROUP BY ALL
