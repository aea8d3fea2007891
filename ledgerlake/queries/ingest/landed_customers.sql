-- uses: data_lines
SELECT fields[1] AS customer_id, fields[2] AS name, fields[3] AS email, fields[4] AS phone, fields[5] AS address,
    CASE WHEN regexp_full_match(fields[6], '[+-]?\d+') THEN try_cast(fields[6] AS INTEGER) END AS credit_score,
    fields[7] AS join_date, fields[8] AS last_update,
    if(file_name < '20240701', TIMESTAMP '2024-07-01 06:00:00', TIMESTAMP '2025-01-01 06:00:00') AS extract_time_utc
FROM data_lines
WHERE folder = 'raw_customers'
