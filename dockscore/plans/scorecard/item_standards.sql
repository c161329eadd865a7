-- uses: run_price_scores, run_rate_standards
SELECT DISTINCT 'price' AS measure, item_id, n AS suppliers, low::DOUBLE AS min_value, high::DOUBLE AS max_value,
       median::DOUBLE AS median_value, standard AS standard_value
FROM run_price_scores
UNION ALL
SELECT 'pass_rate', item_id, n, low, high, two_medians / 2, s / 600000 FROM run_rate_standards
