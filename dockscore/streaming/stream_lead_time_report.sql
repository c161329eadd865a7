-- uses: run_lead_scores
SELECT supl_id, item_id, lead_time_score, scored_orders FROM run_lead_scores
