-- uses: lines_in_declared_order as landing_lines, rows_after_full_run
SELECT * FROM rows_after_full_run
