-- uses: current_customers
SELECT customer_id FROM current_customers
WHERE nullif(lower(trim(name, ' ')), '') IN (SELECT lower(trim(listed_name, ' ')) FROM watchlist)
