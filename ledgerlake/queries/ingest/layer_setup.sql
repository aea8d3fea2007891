SELECT table_name, column_name, list_position(names, column_name) AS column_position,
    CASE column_name WHEN 'credit_score' THEN 'int' WHEN 'amount' THEN 'double'
        WHEN 'extract_time_utc' THEN 'timestamp' ELSE 'string' END AS data_type,
    table_rows
FROM (
    SELECT 'bronze_customers' AS table_name, count(*) AS table_rows,
        ['customer_id', 'name', 'email', 'phone', 'address', 'credit_score', 'join_date', 'last_update',
            'extract_time_utc'] AS names
    FROM raw_customers
    UNION ALL
    SELECT 'bronze_transactions', count(*),
        ['transaction_id', 'customer_id_trans', 'branch_id_trans', 'channel', 'transaction_type', 'amount',
            'currency', 'timestamp', 'status', 'extract_time_utc']
    FROM raw_transactions
    UNION ALL
    SELECT 'bronze_branches', count(*), ['branch_id', 'name', 'location', 'timezone', 'extract_time_utc']
    FROM raw_branches
), unnest(names) AS listed (column_name)
