SELECT * FROM raw_branches
WHERE branch_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY branch_id ORDER BY extract_time_utc DESC, name, location, timezone) = 1
