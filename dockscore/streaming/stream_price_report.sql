-- uses: lines=po_lines_merge, run_price_scores
SELECT item_id, supl_id, price, price_score FROM run_price_scores
