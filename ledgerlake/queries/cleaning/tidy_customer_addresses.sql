SELECT customer_id, address, nullif(trim(parts.street, ' '), '') AS street, nullif(trim(parts.city, ' '), '') AS city,
    nullif(upper(parts.state), '') AS state, nullif(parts.zip, '') AS zip_code
FROM (
    SELECT DISTINCT customer_id, address,
        regexp_extract(address, '(?s)^(.*),([^,]*), *([^, ]*) *([^, ]*)[^,]*$', ['street', 'city', 'state', 'zip'])
            AS parts
    FROM raw_customers)
