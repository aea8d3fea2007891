WITH feeds (folder, declared) AS (VALUES
    ('raw_customers', ['customer_id', 'name', 'email', 'phone', 'address', 'credit_score', 'join_date', 'last_update']),
    ('raw_transactions', ['transaction_id', 'customer_id_trans', 'branch_id_trans', 'channel', 'transaction_type',
        'amount', 'currency', 'timestamp', 'status']),
    ('raw_branches', ['branch_id', 'name', 'location', 'timezone'])
), files AS (
    SELECT folder, file_name, count(*) FILTER (trim(line_text, ' ') = '') AS blank_lines,
        coalesce(list(line_text ORDER BY line_id) FILTER (trim(line_text, ' ') <> ''), []) AS texts
    FROM landing_lines GROUP BY ALL
)
SELECT folder, file_name,
    CASE WHEN names IS NULL THEN 'missing' WHEN names = declared THEN 'ok'
        WHEN list_sort(names) = list_sort(declared) THEN 'reordered'
        WHEN names[:len(declared)] = declared THEN 'extended' ELSE 'other' END AS header_status,
    len(texts[2:]) AS data_lines, blank_lines, len(texts[2:]) - len(list_distinct(texts[2:])) AS repeated_lines
FROM (SELECT *, [lower(trim(name, ' ')) FOR name IN string_split(texts[1], ',')] AS names FROM files)
LEFT JOIN feeds USING (folder)
