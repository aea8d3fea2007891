-- Raw customers with their dates read strictly, as joined_on and updated_at.
SELECT *,
    CASE WHEN strftime(try_strptime(join_date, '%d-%m-%Y'), '%d-%m-%Y') = join_date
        THEN try_strptime(join_date, '%d-%m-%Y')::DATE END AS joined_on,
    CASE WHEN strftime(try_strptime(last_update, '%d-%m-%Y %H:%M'), '%d-%m-%Y %H:%M') = last_update
        THEN try_strptime(last_update, '%d-%m-%Y %H:%M') END AS updated_at,
    CASE WHEN credit_score >= 800 THEN 'excellent' WHEN credit_score >= 700 THEN 'good'
        WHEN credit_score >= 600 THEN 'fair' WHEN credit_score >= 300 THEN 'poor'
        WHEN credit_score IS NOT NULL THEN 'very poor' END AS band
FROM raw_customers
