WITH cells AS (
    SELECT 'raw_transactions' AS table_name, *
    FROM (SELECT COLUMNS(* EXCLUDE (extract_time_utc))::VARCHAR
        FROM (SELECT * REPLACE (if(amount = 0, 0, amount) AS amount) FROM raw_transactions))
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_customers', *
    FROM (SELECT COLUMNS(* EXCLUDE (extract_time_utc))::VARCHAR FROM raw_customers)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_branches', *
    FROM (SELECT COLUMNS(* EXCLUDE (extract_time_utc))::VARCHAR FROM raw_branches)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    CASE WHEN column_name NOT IN ('amount', 'credit_score')
        THEN count(*) FILTER (cell LIKE ' %' OR cell LIKE '% ') END AS padded_count,
    CASE WHEN column_name NOT IN ('amount', 'credit_score') THEN max(length(cell))::INTEGER END AS max_length
FROM cells GROUP BY table_name, column_name
