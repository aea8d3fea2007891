-- uses: data_lines
SELECT fields[1] AS branch_id, fields[2] AS name, fields[3] AS location, fields[4] AS timezone,
    if(file_name < '20240701', TIMESTAMP '2024-07-01 06:00:00', TIMESTAMP '2025-01-01 06:00:00') AS extract_time_utc
FROM data_lines
WHERE folder = 'raw_branches'
