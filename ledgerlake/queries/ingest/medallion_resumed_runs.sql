-- uses: landed_customers as raw_customers, landed_transactions as raw_transactions
-- uses: landed_branches as raw_branches, mid_year_table_sizes, year_end_table_sizes
SELECT 1 AS run_no, * FROM mid_year_table_sizes
UNION ALL
SELECT unnest([2, 3]), * FROM year_end_table_sizes
