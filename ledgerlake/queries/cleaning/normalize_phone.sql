SELECT * REPLACE (regexp_replace(phone, '[^0-9]', '', 'g') AS phone) FROM raw_customers
