-- uses: silver_transactions, silver_customers
WITH dates AS (
    SELECT unnest([DATE '2024-04-01', DATE '2024-07-01', DATE '2024-10-01', DATE '2025-01-01']) AS today
), activity AS (
    SELECT today, customer_id_trans AS id, round(sum(amount), 2) AS total, max(timestamp) AS latest
    FROM silver_transactions JOIN dates ON extract_time_ist < today + INTERVAL 690 MINUTE GROUP BY ALL
), details AS (
    SELECT * FROM silver_customers JOIN dates ON extract_time_ist < today + INTERVAL 690 MINUTE
), members AS (
    SELECT today, 'High_Value' AS segment, id FROM activity WHERE total > 10000
    UNION SELECT today, 'Inactive', id FROM activity WHERE latest < today - INTERVAL 3 MONTH
    UNION SELECT today, 'New_User', customer_id FROM details WHERE join_date >= today - INTERVAL 1 MONTH
    UNION SELECT today, 'Credit_Risk', customer_id FROM details WHERE credit_score < 600
    UNION SELECT today, 'Loyal', customer_id FROM details WHERE join_date < today - 1825
), compared AS (
    SELECT today, segment, now.id AS now_id, earlier.id AS earlier_id
    FROM members now
    FULL JOIN (SELECT * REPLACE ((today + INTERVAL 3 MONTH)::DATE AS today) FROM members) earlier
        USING (today, segment, id)
)
SELECT today AS snapshot_date, segment AS segment_name, count(now_id) AS members,
    count(now_id) FILTER (earlier_id IS NULL) AS entered, count(earlier_id) FILTER (now_id IS NULL) AS departed
FROM (SELECT today, unnest(['High_Value', 'New_User', 'Inactive', 'Credit_Risk', 'Loyal']) AS segment FROM dates)
LEFT JOIN compared USING (today, segment)
GROUP BY ALL
