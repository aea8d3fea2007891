-- Raw transactions with their event_time, which is null unless the text is exactly a real minute.
SELECT *, CASE WHEN strftime(try_strptime(timestamp, '%d-%m-%Y %H:%M'), '%d-%m-%Y %H:%M') = timestamp
    THEN try_strptime(timestamp, '%d-%m-%Y %H:%M') END AS event_time
FROM raw_transactions
