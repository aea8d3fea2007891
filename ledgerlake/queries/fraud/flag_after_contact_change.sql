-- uses: current_transactions, customer_history
WITH given AS (
    SELECT upper(trim(customer_id, ' ')) AS customer_id, changed_at, update_id, lower(trim(email, ' ')) AS email,
        regexp_replace(phone, '[^0-9]', '', 'g') AS phone
    FROM (
        SELECT customer_id, valid_from AS changed_at, NULL AS update_id, email, phone FROM customer_history
        UNION ALL SELECT customer_id, updated_at, update_id, email, phone FROM contact_updates)
    WHERE changed_at IS NOT NULL
), usable AS (
    SELECT *, 'email' AS kind, email AS value FROM given WHERE contains(email, '@')
    UNION ALL SELECT *, 'phone', phone FROM given WHERE length(phone) >= 7 AND phone <> repeat(phone[1], length(phone))
), news AS (
    FROM usable
    QUALIFY update_id IS NOT NULL OR value IS DISTINCT FROM
        lag(value) OVER (PARTITION BY customer_id, kind, update_id ORDER BY changed_at, value)
), changes AS (
    SELECT customer_id, changed_at, string_agg(DISTINCT kind, ',' ORDER BY kind) AS changed
    FROM (
        FROM news
        QUALIFY value <> lag(value) OVER (
            PARTITION BY customer_id, kind ORDER BY changed_at, update_id NULLS FIRST, value))
    GROUP BY ALL
)
SELECT transaction_id, customer_id_trans, timestamp, amount, changed_at, changed
FROM current_transactions
JOIN changes ON customer_id = customer_id_trans AND timestamp BETWEEN changed_at AND changed_at + INTERVAL 7 DAY
WHERE lower(trim(transaction_type, ' ')) IN ('transfer', 'withdrawal')
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY changed_at DESC) = 1
