SELECT coalesce(branch_id, 'Unknown') AS branch_id, coalesce(name, 'Unknown') AS name,
    coalesce(location, 'Unknown') AS location, coalesce(timezone, 'Unknown') AS timezone,
    extract_time_utc + INTERVAL 330 MINUTE AS extract_time_ist
FROM (SELECT DISTINCT * FROM raw_branches)
