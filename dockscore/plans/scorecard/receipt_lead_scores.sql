-- uses: run_receipt_scores
SELECT entry_id, poh_id, supl_id, item_id, ord_date, received_date, lead_days, received_qty, total_ordered,
       receipt_score
FROM run_receipt_scores
