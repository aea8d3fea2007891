-- uses: current_customers, contacts, contact_steps
WITH smallest AS (
    SELECT origin AS contact, min(holder) AS member
    FROM contact_steps JOIN (SELECT contact, min(customer_id) AS holder FROM contacts GROUP BY ALL) ON contact = target
    GROUP BY origin
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (
    SELECT customer_id, coalesce(min(member), customer_id) AS group_id
    FROM current_customers LEFT JOIN contacts USING (customer_id) LEFT JOIN smallest USING (contact)
    GROUP BY customer_id)
