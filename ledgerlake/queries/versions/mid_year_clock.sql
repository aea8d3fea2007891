SELECT TIMESTAMP '2024-07-01 06:00:00' AS clock
