SELECT coalesce(customer_id, 'Unknown') AS customer_id, coalesce(name, 'Unknown') AS name,
    coalesce(email, 'Unknown') AS email, coalesce(phone, 'Unknown') AS phone, coalesce(address, 'Unknown') AS address,
    coalesce(credit_score, 0) AS credit_score, coalesce(join_date, 'Unknown') AS join_date,
    coalesce(last_update, 'Unknown') AS last_update, extract_time_utc
FROM raw_customers
