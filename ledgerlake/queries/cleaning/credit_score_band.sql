-- uses: dated_customers
SELECT * EXCLUDE (joined_on, updated_at, band), band AS credit_score_category FROM dated_customers
