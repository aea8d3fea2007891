-- uses: dated_customers
SELECT * EXCLUDE (joined_on, updated_at, band) REPLACE (joined_on AS join_date, updated_at AS last_update)
FROM dated_customers
