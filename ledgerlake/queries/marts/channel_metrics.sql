-- uses: enriched_transactions
SELECT channel, count(transaction_id) AS total_channel_transactions, sum(amount) AS total_channel_revenue
FROM enriched_transactions GROUP BY ALL
