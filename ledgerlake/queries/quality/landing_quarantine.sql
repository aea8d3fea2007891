-- uses: data_lines
SELECT line_id, folder, file_name,
    CASE WHEN line_text = header_text THEN 'repeated_header'
        WHEN len(fields) < declared THEN 'too_few_fields'
        WHEN len(fields) > declared THEN 'too_many_fields'
        WHEN fields[6] IS NULL THEN NULL
        WHEN folder = 'raw_customers'
            AND (NOT regexp_full_match(fields[6], '[+-]?\d+') OR try_cast(fields[6] AS INTEGER) IS NULL)
            OR try_cast(fields[6] AS DOUBLE) IS NULL THEN 'bad_number' END AS reason,
    line_text
FROM data_lines
JOIN (VALUES ('raw_customers', 8), ('raw_transactions', 9), ('raw_branches', 4)) AS feeds (folder, declared)
    USING (folder)
WHERE reason IS NOT NULL
