-- uses: run_order_scores
SELECT * EXCLUDE (run) FROM run_order_scores
