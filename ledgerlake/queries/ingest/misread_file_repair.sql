-- uses: rows_after_full_run as old, rows_after_repair as new
SELECT table_name, count(*) FILTER (side = 'old') AS rows_before, count(*) FILTER (side = 'new') AS rows_after,
    count(*) FILTER (side = 'removed') AS rows_removed, count(*) FILTER (side = 'added') AS rows_added
FROM unnest([
    'bronze_customers', 'bronze_transactions', 'bronze_branches',
    'silver_customers', 'silver_transactions', 'silver_branches',
    'gold_joined_transactions_customers_branches', 'gold_customer_segments', 'gold_fraud_flags']) names(table_name)
LEFT JOIN (
    SELECT table_name, 'old' AS side FROM old
    UNION ALL SELECT table_name, 'new' FROM new
    UNION ALL SELECT table_name, 'removed' FROM (FROM old EXCEPT ALL FROM new)
    UNION ALL SELECT table_name, 'added' FROM (FROM new EXCEPT ALL FROM old)) USING (table_name)
GROUP BY table_name
