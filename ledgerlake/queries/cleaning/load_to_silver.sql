SELECT run_no, table_name, bronze_rows, silver_rows, bronze_rows - silver_rows AS duplicates_removed
FROM (VALUES (1, TIMESTAMP '2024-07-01 06:00:00'), (2, TIMESTAMP 'infinity')) AS runs (run_no, clock), LATERAL (
    SELECT 'silver_customers' AS table_name, count(*) AS bronze_rows, count(DISTINCT c) AS silver_rows
    FROM raw_customers c WHERE extract_time_utc < clock
    UNION ALL
    SELECT 'silver_transactions', count(*), count(DISTINCT t) FROM raw_transactions t WHERE extract_time_utc < clock
    UNION ALL
    SELECT 'silver_branches', count(*), count(DISTINCT b) FROM raw_branches b WHERE extract_time_utc < clock)
