-- uses: run_receipt_scores
SELECT run, poh_id, supl_id, item_id, count(*) AS receipts, min(lead_days) AS min_lead_days,
       max(lead_days) AS max_lead_days, sum(received_qty)::BIGINT AS received_qty, sum(receipt_score) AS order_score
FROM run_receipt_scores
GROUP BY ALL
