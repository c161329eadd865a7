-- uses: run_lead_scores
SELECT supl_id, item_id, lead_time_score FROM run_lead_scores
