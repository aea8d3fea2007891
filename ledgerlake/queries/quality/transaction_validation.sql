-- uses: timed_transactions
SELECT DISTINCT * EXCLUDE (event_time), concat_ws(',',
    CASE WHEN coalesce(trim(transaction_id, ' '), '') = '' THEN 'missing_id' END,
    CASE WHEN coalesce(trim(customer_id_trans, ' '), '') = '' THEN 'missing_customer' END,
    CASE WHEN coalesce(trim(branch_id_trans, ' '), '') = '' THEN 'missing_branch' END,
    CASE WHEN isfinite(amount) IS NOT TRUE THEN 'missing_amount' END,
    CASE WHEN regexp_full_match(currency, '[A-Z]{3}') IS NOT TRUE THEN 'bad_currency' END,
    CASE WHEN event_time IS NULL THEN 'bad_timestamp' END,
    CASE WHEN event_time > extract_time_utc THEN 'future_timestamp' END) AS reasons
FROM timed_transactions
WHERE reasons <> ''
