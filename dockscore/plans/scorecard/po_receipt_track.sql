-- uses: run_track
SELECT * EXCLUDE (run, entry_id, lead_days, is_returned) FROM run_track
