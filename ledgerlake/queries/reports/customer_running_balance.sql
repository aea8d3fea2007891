-- uses: current_transactions
WITH entries AS (
    SELECT transaction_id, upper(trim(customer_id_trans, ' ')) AS customer_id_trans,
        upper(trim(currency, ' ')) AS currency, timestamp, amount,
        CASE WHEN lower(trim(transaction_type, ' ')) IN ('deposit', 'refund') THEN 'credit'
            WHEN lower(trim(transaction_type, ' ')) IN ('payment', 'withdrawal', 'transfer') THEN 'debit'
            ELSE 'unknown' END AS direction,
        abs(amount) * CASE direction WHEN 'credit' THEN 1 WHEN 'debit' THEN -1 END AS change
    FROM current_transactions
    WHERE lower(trim(status, ' ')) = 'completed' AND trim(customer_id_trans, ' ') <> ''
), openings AS (
    SELECT upper(trim(customer_id, ' ')) AS customer_id_trans, upper(trim(currency, ' ')) AS currency,
        arg_max(opening_balance, balance_id) AS opening
    FROM opening_balances WHERE opening_balance IS NOT NULL GROUP BY 1, 2
)
SELECT entries.*, round(coalesce(opening, 0) + sum(coalesce(change, 0)) OVER account, 2) AS balance
FROM entries LEFT JOIN openings USING (customer_id_trans, currency)
WINDOW account AS (PARTITION BY customer_id_trans, currency ORDER BY timestamp NULLS LAST, transaction_id)
