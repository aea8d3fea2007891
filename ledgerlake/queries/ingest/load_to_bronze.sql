-- uses: landed_customers, landed_transactions, landed_branches
SELECT 'bronze_customers' AS table_name, extract_time_utc, count(*) AS row_count, count(DISTINCT c) AS distinct_rows
FROM landed_customers c GROUP BY ALL
UNION ALL
SELECT 'bronze_transactions', extract_time_utc, count(*), count(DISTINCT t) FROM landed_transactions t GROUP BY ALL
UNION ALL
SELECT 'bronze_branches', clock, count(*), count(DISTINCT (branch_id, name, location, timezone))
FROM landed_branches
JOIN (VALUES (TIMESTAMP '2024-07-01 06:00:00'), (TIMESTAMP '2025-01-01 06:00:00'), (TIMESTAMP '2025-01-02 06:00:00'))
    AS runs (clock) ON clock >= extract_time_utc
GROUP BY ALL
