-- uses: current_transactions
WITH rates AS (
    SELECT upper(trim(currency, ' ')) AS code, rate_date, max(usd_rate) AS usd_rate
    FROM fx_rates WHERE usd_rate > 0 AND NOT isnan(usd_rate) GROUP BY ALL
), converted AS (
    SELECT customer_id_trans, amount * if(t.code = 'USD', 1,
        (SELECT arg_max(usd_rate, rate_date) FROM rates WHERE rates.code = t.code AND rate_date <= t.day)) AS usd
    FROM (SELECT *, upper(trim(currency, ' ')) AS code, timestamp::DATE AS day FROM current_transactions) t
)
SELECT customer_id_trans, count(usd) AS converted_count, count(*) - count(usd) AS unconverted_count,
    sum(usd) AS total_usd
FROM converted GROUP BY ALL
