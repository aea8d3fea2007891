-- uses: timed_transactions
SELECT * EXCLUDE (event_time) REPLACE (event_time AS timestamp)
FROM timed_transactions
WHERE extract_time_utc BETWEEN event_time AND event_time + INTERVAL 168 HOUR
