-- uses: run_price_scores, run_lead_scores, run_quality_scores
SELECT item_id, supl_id, 'price_missing' AS finding, NULL::DOUBLE AS observed FROM run_price_scores WHERE price IS NULL
UNION ALL
SELECT item_id, supl_id, 'price_standard_unusable', NULL FROM run_price_scores WHERE coalesce(standard, 0) = 0
UNION ALL
SELECT item_id, supl_id, 'lead_undefined', NULL FROM run_lead_scores WHERE lead_time_score IS NULL
UNION ALL
SELECT item_id, supl_id, 'lead_out_of_range', lead_time_score
FROM run_lead_scores WHERE round(lead_time_score, 9) NOT BETWEEN 0 AND 10
UNION ALL
SELECT item_id, supl_id, 'rate_undefined', NULL FROM run_quality_scores WHERE pass_rate IS NULL OR standard IS NULL
UNION ALL
SELECT item_id, supl_id, 'rate_out_of_range', pass_rate FROM run_quality_scores WHERE pass_rate NOT BETWEEN 0 AND 1
UNION ALL
SELECT item_id, supl_id, 'rate_standard_above_one', standard FROM run_quality_scores WHERE standard > 1
UNION ALL
SELECT item_id, supl_id, 'rate_zero_divide', NULL FROM run_quality_scores WHERE pass_rate_score IS NULL
