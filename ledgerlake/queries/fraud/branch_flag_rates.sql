-- uses: current_transactions, rule_hits
SELECT *, (rank() OVER (PARTITION BY transaction_month ORDER BY flag_rate DESC))::INTEGER AS rate_rank
FROM (
    SELECT branch_id_trans, date_trunc('month', timestamp)::DATE AS transaction_month, count(*) AS transaction_count,
        count(*) FILTER (flagged) AS flagged_count, count(*) FILTER (flagged) / count(*) AS flag_rate,
        coalesce(sum(amount) FILTER (flagged), 0) AS flagged_amount
    FROM (SELECT *, transaction_id IN (SELECT transaction_id FROM rule_hits) AS flagged FROM current_transactions)
    WHERE branch_id_trans IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY ALL)
