"""Order fulfilment jobs, which also cover orders excluded from the lead-time score.

``order_fulfilment`` writes the delivery history. The other jobs read it from the ``history`` folder if one is
given, and otherwise build it from the source tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockscore.operators import fulfilment
from dockscore.operators.lead_time import score_by_item_standard
from dockscore.operators.selection import filter_by_items
from dockscore.plans.scoring import Scoring
from dockscore.settings import DEFAULTS, Settings
from dockscore.sources.history import read_history
from dockscore.sources.scratch import resolve_output_folder
from dockscore.sources.stored import StoredTable
from dockscore.sources.tables import Source, open_tables

HISTORY_TABLE = "order_fulfilment"


def load_deliveries(
    spark: SparkSession, source: Source, settings: Settings, history: str | None
) -> DataFrame:
    """Read the delivery history from the ``history`` folder if given, otherwise build it from the source tables."""
    if history:
        return read_history(spark, f"{history}/{HISTORY_TABLE}", settings)
    tables = open_tables(spark, source, settings)
    return fulfilment.build_delivery_history(
        tables.headers, tables.lines, tables.log, settings
    )


def order_fulfilment(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Write the delivery history of every ordered item, without double counting revisions or duplicate entries."""
    deliveries = load_deliveries(spark, source, settings, None)
    table = StoredTable(
        spark, f"{resolve_output_folder(spark, output)}/{HISTORY_TABLE}"
    )
    return table.replace(deliveries, settings.describe())


def overdue_order_aging(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    history: str | None = None,
) -> DataFrame:
    """Compute the overdue, undelivered quantities per supplier, by age."""
    return fulfilment.compute_overdue_aging(
        load_deliveries(spark, source, settings, history), settings
    )


def on_time_in_full(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    history: str | None = None,
) -> DataFrame:
    """Compute the share of orders delivered in full within the standard lead time (OTIF), per supplier and month."""
    return fulfilment.compute_on_time_in_full(
        load_deliveries(spark, source, settings, history), settings
    )


def item_lead_time_percentiles(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    history: str | None = None,
) -> DataFrame:
    """Compute quantity-weighted lead-time percentiles per item, as a basis for item-specific standards."""
    return fulfilment.compute_item_percentiles(
        load_deliveries(spark, source, settings, history), settings
    )


def lead_time_by_item_standard(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    history: str | None = None,
    min_orders: int = 5,
) -> DataFrame:
    """Score lead times against each item's historical median, so suppliers are not penalized for long-lead items."""
    standards = fulfilment.compute_item_standard_days(
        load_deliveries(spark, source, settings, history), settings, min_orders
    )
    scoring = Scoring.open(spark, source, settings)
    return filter_by_items(
        score_by_item_standard(
            scoring.deliveries, standards, settings.lead_standard_days
        ),
        scoring.items,
    )


def approx_lead_time_quantiles(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    history: str | None = None,
) -> DataFrame:
    """Estimate lead-time quantiles per supplier, per order month and overall, for comparison with the standard."""
    return fulfilment.compute_lead_time_quantiles(
        load_deliveries(spark, source, settings, history)
    )


def delivery_survival_curve(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    history: str | None = None,
) -> DataFrame:
    """Estimate the probability that an order is still undelivered after each number of days, per supplier."""
    return fulfilment.compute_survival_curve(
        load_deliveries(spark, source, settings, history), settings
    )
