-- uses: run_cards, scorecard_price_lead
-- The other relations are the stages that run_cards is built from.
WITH controls(table_name, control) AS (
    SELECT 'latest_item_prices', list(price::DECIMAL(38, 7)) FROM run_price_scores
    UNION ALL SELECT 'price_report', list(price_score) FROM run_price_scores
    UNION ALL SELECT 'po_receipt_track', list(received_qty) FROM run_track
    UNION ALL SELECT 'lead_time_report', list(stored_lead_score) FROM run_lead_scores
    UNION ALL SELECT 'supplier_pass_rates', list(pass_rate) FROM run_pass_rates
    UNION ALL SELECT 'quality_report', list(stored_quality_score) FROM run_quality_scores
    UNION ALL SELECT 'scorecard_full', list(total_score) FROM run_cards
    UNION ALL SELECT 'scorecard_price_lead', list(total_score) FROM scorecard_price_lead
)
SELECT table_name, coalesce(len(control), 0) AS row_count, row_count - coalesce(list_count(control), 0) AS null_count,
       coalesce(list_sum(control), 0)::DECIMAL(38, 7) AS control_sum
FROM controls
