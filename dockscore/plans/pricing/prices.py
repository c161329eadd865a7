"""Purchase price history jobs, based on the current revision of each order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockscore.operators import price_history
from dockscore.operators.selection import purchases
from dockscore.plans.inspection.outcomes import load_lots
from dockscore.settings import DEFAULTS, Settings
from dockscore.sources.scratch import resolve_output_folder
from dockscore.sources.stored import StoredTable
from dockscore.sources.tables import Source, open_tables


def load_purchases(
    spark: SparkSession, source: Source, settings: Settings
) -> DataFrame:
    tables = open_tables(spark, source, settings)
    return purchases(tables.headers, tables.lines, settings)


def price_history_intervals(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Write the effective date range of each price, per supplier and item."""
    periods = price_history.build_price_periods(load_purchases(spark, source, settings))
    return StoredTable(
        spark, f"{resolve_output_folder(spark, output)}/price_history"
    ).replace(periods, settings.describe())


def rejected_goods_cost(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    history: str | None = None,
) -> DataFrame:
    """Compute the cost of goods rejected at inspection per supplier and month, using the price in effect at the time."""
    periods = price_history.build_price_periods(load_purchases(spark, source, settings))
    return price_history.compute_rejection_costs(
        load_lots(spark, source, settings, history), periods
    )


def price_outlier_lines(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    min_purchases: int = 5,
    deviations: int = 5,
) -> DataFrame:
    """Find order prices far from the item's median. A single outlier shifts the standard price for every supplier."""
    return price_history.find_price_outliers(
        load_purchases(spark, source, settings), min_purchases, deviations
    )


def supplier_price_index(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute a chained monthly price index per supplier to reveal gradual price increases."""
    return price_history.compute_price_index(load_purchases(spark, source, settings))


def approx_price_standards(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate a long-run standard price per item from all its purchases. The median is always an observed price."""
    return price_history.compute_long_run_standards(
        load_purchases(spark, source, settings)
    )
