-- uses: dated_customers
SELECT customer_id, name, email, regexp_replace(phone, '[^0-9]', '', 'g') AS phone, address, credit_score,
    joined_on AS join_date, updated_at AS last_update, band AS credit_score_category, extract_time_utc
FROM (
    SELECT * FROM dated_customers
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, extract_time_utc DESC,
        name, email, phone, address, credit_score, join_date, last_update) = 1)
