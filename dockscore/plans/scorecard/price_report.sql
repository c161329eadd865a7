-- uses: run_price_scores
SELECT item_id, supl_id, price_score FROM run_price_scores
