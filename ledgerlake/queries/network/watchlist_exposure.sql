-- uses: listed_customers, contacts, contact_steps
WITH exposed AS (
    SELECT contact AS origin, min(customer_id) AS source
    FROM contacts JOIN listed_customers USING (customer_id) GROUP BY ALL
), paths AS (
    SELECT customer_id, 0 AS hops, customer_id AS source FROM listed_customers
    UNION ALL
    SELECT customer_id, steps + 1, source
    FROM exposed JOIN contact_steps USING (origin) JOIN contacts ON contact = target
)
SELECT customer_id, min(hops) AS hops, first(source ORDER BY hops, source) AS nearest_listed_id
FROM paths GROUP BY customer_id
