"""Spend analysis over the whole order history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockscore.operators import spend
from dockscore.plans.pricing.prices import load_purchases
from dockscore.settings import DEFAULTS, Settings
from dockscore.sources.tables import Source, open_tables


def spend_rollup(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate spend by product family, supplier and month, with subtotals and a grand total."""
    return spend.rollup(
        load_purchases(spark, source, settings),
        open_tables(spark, source, settings).items,
    )


def item_spend_classes(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify items by cumulative spend (ABC analysis) to prioritize supplier reviews."""
    return spend.classify_items_by_spend(load_purchases(spark, source, settings))


def item_supply_concentration(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure each item's supplier concentration and how much its top supplier depends on that item."""
    return spend.compute_supply_concentration(load_purchases(spark, source, settings))
