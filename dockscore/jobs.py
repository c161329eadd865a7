"""Registry of all jobs, indexed by area and by name."""

from dockscore.plans import predictions
from dockscore.plans.delivery import fulfilment, receiving
from dockscore.plans.inspection import capacity, outcomes
from dockscore.plans.loading import feeds, validation
from dockscore.plans.pricing import prices, spending
from dockscore.plans.scorecard import audit, drilldown, history, publishing, reports
from dockscore.plans.sourcing import comparisons, decisions, suppliers
from dockscore.streaming import delays, landing, returns, scores, sessions

AREAS = {
    "scorecard": (
        reports.price_report,
        reports.lead_time_report,
        reports.quality_report,
        reports.scorecard_full,
        reports.scorecard_price_lead,
        reports.combined_reports,
        reports.scorecard_case_blind,
        reports.lead_standard_sweep,
        drilldown.recent_order_lines,
        drilldown.latest_item_prices,
        drilldown.item_standards,
        drilldown.po_item_totals,
        drilldown.po_receipt_track,
        drilldown.receipt_lead_scores,
        drilldown.order_lead_scores,
        drilldown.returned_order_items,
        drilldown.lot_move_totals,
        drilldown.inspected_lots,
        drilldown.supplier_pass_rates,
        audit.scorecard_coverage_gaps,
        audit.unreasonable_scores,
        audit.unscored_receipts,
        audit.double_counting_impact,
        audit.score_confidence,
        publishing.scorecard_batch_run,
        publishing.scorecard_refresh_merge,
        publishing.scorecard_all_families,
        history.scorecard_monthly_backfill,
        history.score_restatements,
        history.score_change_explanation,
    ),
    "loading": (
        feeds.log_export_load,
        feeds.po_lines_merge,
        feeds.scorecard_from_feeds,
        validation.source_validation,
    ),
    "sourcing": (
        comparisons.item_supplier_ranking,
        comparisons.supplier_score_rollup,
        comparisons.score_correlations,
        comparisons.supplier_segments,
        comparisons.supplier_strength_ratings,
        comparisons.supplier_lead_effects,
        decisions.sourcing_savings,
        decisions.order_award_plan,
        suppliers.sourcing_clusters,
        suppliers.supplier_identity_matching,
        suppliers.scorecard_by_firm,
    ),
    "delivery": (
        fulfilment.order_fulfilment,
        fulfilment.overdue_order_aging,
        fulfilment.on_time_in_full,
        fulfilment.item_lead_time_percentiles,
        fulfilment.lead_time_by_item_standard,
        fulfilment.approx_lead_time_quantiles,
        fulfilment.delivery_survival_curve,
        receiving.receipt_reconciliation,
        receiving.po_revision_audit,
        receiving.receipt_line_allocation,
        receiving.double_posted_receipts,
        receiving.frequent_receipt_sources,
    ),
    "inspection": (
        capacity.inspection_backlog_daily,
        capacity.inspection_turnaround,
        capacity.approx_receiving_activity,
        outcomes.lot_outcomes,
        outcomes.strict_pass_rates,
        outcomes.rolling_pass_rates,
        outcomes.lot_failure_control_chart,
        outcomes.faulty_lot_streaks,
        outcomes.lot_audit_sample,
    ),
    "pricing": (
        prices.price_history_intervals,
        prices.rejected_goods_cost,
        prices.price_outlier_lines,
        prices.supplier_price_index,
        prices.approx_price_standards,
        spending.spend_rollup,
        spending.item_spend_classes,
        spending.item_supply_concentration,
    ),
    "predictions": (
        predictions.lead_time_prediction,
        predictions.lot_failure_risk,
        predictions.next_quarter_score_forecast,
    ),
    "streaming": (
        delays.stream_inspection_delays,
        landing.stream_log_landing,
        returns.stream_return_rates,
        scores.stream_lead_time_report,
        scores.stream_quality_report,
        scores.stream_price_report,
        sessions.stream_delivery_sessions,
    ),
}

JOBS = {job.__name__: job for jobs in AREAS.values() for job in jobs}
