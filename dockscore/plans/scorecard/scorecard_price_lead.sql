-- uses: run_price_scores, run_lead_scores
SELECT item_id, supl_id, price_score, stored_lead_score AS lead_time_score,
       ((price_score + stored_lead_score) * 0.5)::DECIMAL(16, 6) AS total_score
FROM run_price_scores JOIN run_lead_scores USING (item_id, supl_id)
