-- uses: run_quality_scores
SELECT item_id, supl_id, pass_rate_score FROM run_quality_scores
