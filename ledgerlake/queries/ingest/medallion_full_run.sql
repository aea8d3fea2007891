-- uses: bronze_customers as raw_customers, bronze_transactions as raw_transactions
-- uses: bronze_branches as raw_branches, comprehensive_metrics
SELECT * FROM comprehensive_metrics
