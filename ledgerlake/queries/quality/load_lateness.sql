-- uses: timed_transactions
SELECT * EXCLUDE (delays), delays[(len(delays) + 1) // 2] AS median_delay,
    delays[(99 * len(delays) + 99) // 100] AS p99_delay, delays[-1] AS max_delay
FROM (
    SELECT extract_time_utc, count(*) AS row_count, count(*) - count(delay) AS unreadable_rows,
        count(*) FILTER (delay < 0) AS future_rows, count(*) FILTER (delay > 2880) AS late_rows,
        list(delay ORDER BY delay) FILTER (delay >= 0) AS delays
    FROM (
        SELECT DISTINCT *, date_diff('minute', event_time, date_trunc('minute', extract_time_utc)) AS delay
        FROM timed_transactions)
    GROUP BY ALL)
