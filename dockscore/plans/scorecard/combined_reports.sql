-- uses: lead_time_report, quality_report, scorecard_full, scorecard_price_lead
SELECT 'scorecard_full' AS report, item_id, supl_id, price_score::DOUBLE AS price_score,
       lead_time_score::DOUBLE AS lead_time_score, pass_rate_score::DOUBLE AS pass_rate_score,
       total_score::DOUBLE AS total_score
FROM scorecard_full
UNION ALL
SELECT 'scorecard_price_lead', item_id, supl_id, price_score, lead_time_score, NULL, total_score
FROM scorecard_price_lead
UNION ALL
SELECT 'lead_time_report', item_id, supl_id, NULL, lead_time_score, NULL, NULL FROM lead_time_report
UNION ALL
SELECT 'quality_report', item_id, supl_id, NULL, NULL, pass_rate_score, NULL FROM quality_report
