-- uses: year_end_clock as run_clock, segments_at_clock
SELECT * FROM segments_at_clock
