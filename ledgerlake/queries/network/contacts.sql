-- uses: current_customers
SELECT customer_id, lower(trim(email, ' ')) AS contact FROM current_customers WHERE contains(email, '@')
UNION ALL
SELECT customer_id, phone FROM current_customers WHERE length(phone) >= 7 AND phone <> repeat(phone[1], length(phone))
