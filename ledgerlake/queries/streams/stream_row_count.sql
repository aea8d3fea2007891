SELECT count(*) AS rows_read, count(DISTINCT t) AS rows_kept, count(*) - count(DISTINCT t) AS rows_dropped
FROM raw_transactions t
