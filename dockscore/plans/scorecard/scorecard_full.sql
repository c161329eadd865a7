-- uses: run_cards
SELECT * EXCLUDE (run) FROM run_cards
