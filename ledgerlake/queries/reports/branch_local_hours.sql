-- uses: current_transactions, current_branches
SELECT branch_id, isodow(local_time)::INTEGER AS local_weekday, hour(local_time)::INTEGER AS local_hour,
    count(*) AS transaction_count, sum(amount) AS total_amount
FROM (
    SELECT branch_id, amount, timezone(zones.name, timezone('UTC', timestamp)) AS local_time
    FROM current_transactions
    JOIN current_branches b ON branch_id = branch_id_trans
    LEFT JOIN (SELECT DISTINCT name FROM pg_timezone_names()) zones ON zones.name = b.timezone)
GROUP BY ALL
