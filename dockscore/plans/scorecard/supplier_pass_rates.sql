-- uses: run_pass_rates
SELECT * EXCLUDE (run) FROM run_pass_rates
