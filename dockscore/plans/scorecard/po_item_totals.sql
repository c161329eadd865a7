-- uses: run_order_totals
SELECT * EXCLUDE (run) FROM run_order_totals
