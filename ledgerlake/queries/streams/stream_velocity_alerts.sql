-- uses: customer_events
SELECT customer_id_trans, time_bucket(INTERVAL 6 HOUR, event_time) - INTERVAL (hours_back) HOUR AS window_start,
    window_start + INTERVAL 24 HOUR AS window_end, count(*) AS transaction_count
FROM customer_events, unnest([0, 6, 12, 18]) AS starts (hours_back)
GROUP BY 1, 2 HAVING count(*) > 5
