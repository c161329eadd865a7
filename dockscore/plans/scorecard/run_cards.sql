-- uses: run_price_scores, run_lead_scores, run_quality_scores
WITH parts AS (
    SELECT run, item_id, supl_id, price_score, stored_lead_score AS lead_time_score,
           stored_quality_score AS pass_rate_score,
           ((price_score + stored_lead_score + stored_quality_score)::DECIMAL(28, 5) * 10000000)::HUGEINT AS units
    FROM run_price_scores
    JOIN run_lead_scores USING (run, item_id, supl_id)
    JOIN run_quality_scores USING (run, item_id, supl_id)
)
SELECT * EXCLUDE (units),
       ((sign(units) * ((abs(units) + 1) // 3))::DECIMAL(20) * 0.0000001)::DECIMAL(18, 7) AS total_score
FROM parts
