-- uses: timed_transactions
SELECT * EXCLUDE (event_time) REPLACE (event_time AS timestamp) FROM timed_transactions
