-- uses: dated_customers
WITH updates AS (
    SELECT *, (name, email, phone, address, credit_score) AS details FROM dated_customers
    WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, updated_at
        ORDER BY extract_time_utc DESC, name, email, phone, address, credit_score, join_date) = 1
), changes AS (
    SELECT * FROM updates
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY customer_id ORDER BY updated_at)
)
SELECT customer_id, (row_number() OVER timeline)::INTEGER AS version_no, name, email, phone, address, credit_score,
    updated_at AS valid_from, lead(updated_at) OVER timeline AS valid_to,
    lead(updated_at) OVER timeline IS NULL AS is_current
FROM changes
WINDOW timeline AS (PARTITION BY customer_id ORDER BY updated_at)
