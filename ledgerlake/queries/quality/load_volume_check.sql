WITH days AS (
    SELECT day::DATE AS load_date,
        (SELECT count(*) FROM raw_transactions WHERE extract_time_utc::DATE = day::DATE) AS row_count
    FROM (
        SELECT unnest(generate_series(
            min(extract_time_utc)::DATE, greatest(max(extract_time_utc)::DATE, '2025-01-01'), INTERVAL 1 DAY)) AS day
        FROM raw_transactions)
)
SELECT *, CASE WHEN row_count = 0 THEN 'missing' WHEN 1.5 * row_count < usual_rows THEN 'low'
    WHEN row_count > 1.5 * usual_rows THEN 'high' ELSE 'ok' END AS verdict
FROM (
    SELECT *, (SELECT median(row_count) FROM days e
        WHERE d.load_date - e.load_date IN (7, 14, 21, 28) AND row_count > 0) AS usual_rows
    FROM days d)
