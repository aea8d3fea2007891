-- uses: silver_transactions, silver_customers, silver_branches
SELECT t.* EXCLUDE (extract_time_ist), t.extract_time_ist AS transaction_extract_time_ist,
    c.name AS customer_name, c.email, c.phone, c.address, c.city, c.state, c.zip_code, c.credit_score_category,
    c.extract_time_ist AS customer_extract_time_ist,
    b.name AS branch_name, b.location, b.timezone, b.extract_time_ist AS branch_extract_time_ist
FROM silver_transactions t
JOIN silver_customers c ON c.customer_id = t.customer_id_trans
JOIN silver_branches b ON b.branch_id = t.branch_id_trans
