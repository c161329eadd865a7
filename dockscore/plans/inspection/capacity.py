"""Capacity planning metrics for incoming inspection."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from dockscore.operators import workload
from dockscore.settings import DEFAULTS, Settings
from dockscore.sources.tables import Source, open_tables


def inspection_backlog_daily(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the daily inspection backlog per item."""
    return workload.compute_daily_backlog(
        open_tables(spark, source, settings).log, settings
    )


def inspection_turnaround(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the weekly funnel from receipt to inspection to outcome, with the time taken to reach each stage."""
    return workload.build_weekly_funnel(
        workload.build_lot_timelines(open_tables(spark, source, settings).log, settings)
    )


def approx_receiving_activity(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS, days: int = 366
) -> DataFrame:
    """Estimate the number of distinct suppliers, items and lots received in the lookback window before each calendar day."""
    first_day = settings.as_of_day - timedelta(days=days - 1)
    last_day = settings.as_of_day
    return workload.estimate_receiving_activity(
        open_tables(spark, source, settings).log, settings, first_day, last_day
    )
