-- uses: dated_customers
SELECT coalesce(customer_id, 'Unknown') AS customer_id, coalesce(name, 'Unknown') AS name,
    coalesce(email, 'Unknown') AS email, regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g') AS phone,
    coalesce(address, 'Unknown') AS address, coalesce(credit_score, 0) AS credit_score,
    joined_on AS join_date, updated_at AS last_update,
    coalesce(string_split(address, ',')[2], 'Unknown') AS city, coalesce(tokens[2], 'Unknown') AS state,
    coalesce(CASE WHEN regexp_full_match(tokens[3], '[+-]?\d+') THEN try_cast(tokens[3] AS INTEGER) END, 0) AS zip_code,
    coalesce(band, 'very poor') AS credit_score_category,
    extract_time_utc + INTERVAL 330 MINUTE AS extract_time_ist
FROM (SELECT DISTINCT *, string_split(string_split(address, ',')[3], ' ') AS tokens FROM dated_customers)
