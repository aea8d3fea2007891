-- uses: year_end_clock as run_clock, bronze_branches as raw_branches, table_sizes
SELECT * FROM table_sizes
