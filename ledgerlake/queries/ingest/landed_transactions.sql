-- uses: data_lines
SELECT fields[1] AS transaction_id, fields[2] AS customer_id_trans, fields[3] AS branch_id_trans,
    fields[4] AS channel, fields[5] AS transaction_type, try_cast(fields[6] AS DOUBLE) AS amount,
    fields[7] AS currency, fields[8] AS timestamp, fields[9] AS status,
    if(file_name < '20240701', TIMESTAMP '2024-07-01 06:00:00', TIMESTAMP '2025-01-01 06:00:00') AS extract_time_utc
FROM data_lines
WHERE folder = 'raw_transactions'
