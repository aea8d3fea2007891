-- uses: data_lines, landing_file_audit
-- The landed lines, with the fields of each data line of a reordered file put into the declared order.
SELECT line_id, folder, file_name, coalesce(rebound, line_text) AS line_text
FROM main.landing_lines
LEFT JOIN (
    SELECT line_id, array_to_string(list_transform(
        string_split(CASE folder
            WHEN 'raw_customers' THEN 'customer_id name email phone address credit_score join_date last_update'
            WHEN 'raw_branches' THEN 'branch_id name location timezone'
            ELSE 'transaction_id customer_id_trans branch_id_trans channel transaction_type amount currency '
                || 'timestamp status' END, ' '),
        lambda name: coalesce('"' || regexp_replace(
            fields[list_position(string_split(lower(replace(header_text, ' ', '')), ','), name)],
            '(["\\])', '\\\1', 'g') || '"', '')), ',') AS rebound
    FROM data_lines JOIN landing_file_audit USING (folder, file_name)
    WHERE header_status = 'reordered') USING (line_id)
