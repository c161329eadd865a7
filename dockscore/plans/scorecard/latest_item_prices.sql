-- uses: run_prices
SELECT * EXCLUDE (run) FROM run_prices
