"""Drill-down reports for each scoring stage, used to explain a score to a supplier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockscore.operators import lead_time
from dockscore.operators.selection import LINE_KEY, filter_by_items
from dockscore.operators.standards import describe_standards
from dockscore.plans.scoring import Scoring
from dockscore.settings import DEFAULTS, Settings
from dockscore.sources.tables import Source


def recent_order_lines(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the order lines used to compute the family's price and lead-time scores."""
    scoring = Scoring.open(spark, source, settings)
    lines = filter_by_items(scoring.order_lines, scoring.items)
    return lines.select(
        *LINE_KEY, "ord_date", "supl_id", "item_id", "ordered", "received", "price"
    )


def latest_item_prices(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each supplier's latest order price for each item in the family."""
    return Scoring.open(spark, source, settings).latest_prices


def item_standards(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return standard prices for the family and standard pass rates for all families, with min, max and median."""
    scoring = Scoring.open(spark, source, settings)
    rates = Scoring(scoring.tables, settings.for_all_families).pass_rates
    return describe_standards(scoring.latest_prices, "price").unionByName(
        describe_standards(rates, "pass_rate")
    )


def po_item_totals(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the recent order-item totals that receipts are measured against, including those with no receipts."""
    return Scoring.open(spark, source, settings).order_totals


def po_receipt_track(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each recent receipt to the totals for its order and item."""
    scoring = Scoring.open(spark, source, settings)
    return lead_time.join_receipts_to_totals(scoring.order_totals, scoring.receipts)


def receipt_lead_scores(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the lead days and score of each receipt that contributes to a lead-time score."""
    scoring = Scoring.open(spark, source, settings)
    receipts = lead_time.select_whole_unit_receipts(scoring.log, settings, ["entry_id"])
    return lead_time.compute_receipt_scores(
        scoring.order_totals, receipts, settings.lead_standard_days
    )


def order_lead_scores(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the lead days, delivered quantity and score of each order that contributes to a lead-time score."""
    return Scoring.open(spark, source, settings).order_scores


def returned_order_items(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the order-items excluded from lead-time scoring because goods were returned."""
    return lead_time.get_returned_orders(
        Scoring.open(spark, source, settings).deliveries
    )


def lot_move_totals(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the inspected and passed quantities per lot label, including unmatched labels."""
    return Scoring.open(spark, source, settings).lot_moves


def inspected_lots(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the lots used to compute pass rates for all families, with the number of times each is counted."""
    scoring = Scoring.open(spark, source, settings.for_all_families)
    return filter_by_items(scoring.lots, scoring.items)


def supplier_pass_rates(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the inspection pass rate per supplier and item, for all families."""
    return Scoring.open(spark, source, settings.for_all_families).pass_rates
