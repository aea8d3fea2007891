-- uses: mid_year_clock as run_clock, first_run_customers as raw_customers
-- uses: first_run_transactions as raw_transactions, first_run_branches as raw_branches, table_sizes
SELECT * FROM table_sizes
