-- uses: enriched_transactions, customer_metrics, branch_metrics, channel_metrics
SELECT c.*, b.* EXCLUDE (branch_id_trans), h.*
FROM (
    SELECT DISTINCT customer_id_trans, customer_name, branch_id_trans, branch_name, channel
    FROM enriched_transactions) e
JOIN customer_metrics c ON c.customer_id_trans = e.customer_id_trans AND c.customer_name = e.customer_name
JOIN branch_metrics b ON b.branch_id_trans = e.branch_id_trans AND b.branch_name = e.branch_name
JOIN channel_metrics h ON h.channel IS NOT DISTINCT FROM e.channel
