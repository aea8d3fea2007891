-- uses: enriched_transactions
SELECT * FROM enriched_transactions
