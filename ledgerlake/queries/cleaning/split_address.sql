SELECT * EXCLUDE (tokens), string_split(address, ',')[2] AS city, tokens[2] AS state,
    CASE WHEN regexp_full_match(tokens[3], '[+-]?\d+') THEN try_cast(tokens[3] AS INTEGER) END AS zip_code
FROM (SELECT *, string_split(string_split(address, ',')[3], ' ') AS tokens FROM raw_customers)
