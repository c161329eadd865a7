"""Lot inspection outcome jobs, which also cover the failed and pending lots excluded from the quality score.

``lot_outcomes`` writes the lot history. The other jobs read it from the ``history`` folder if one is given, and
otherwise build it from the log.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from dockscore.operators import lots
from dockscore.operators.selection import filter_by_items
from dockscore.plans.scoring import Scoring
from dockscore.settings import DEFAULTS, Settings
from dockscore.sources.history import read_history
from dockscore.sources.scratch import resolve_output_folder
from dockscore.sources.stored import StoredTable
from dockscore.sources.tables import Source, open_tables

HISTORY_TABLE = "lot_outcomes"


def load_lots(
    spark: SparkSession, source: Source, settings: Settings, history: str | None
) -> DataFrame:
    """Read the lot history from the ``history`` folder if given, otherwise build it from the log."""
    if history:
        return read_history(spark, f"{history}/{HISTORY_TABLE}", settings)
    return lots.build_lot_history(open_tables(spark, source, settings).log, settings)


def lot_outcomes(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Write the inspection history of every received lot."""
    outcomes = load_lots(spark, source, settings, None)
    return StoredTable(
        spark, f"{resolve_output_folder(spark, output)}/{HISTORY_TABLE}"
    ).replace(outcomes, settings.describe())


def strict_pass_rates(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    history: str | None = None,
) -> DataFrame:
    """Compare each reported pass rate with a strict rate that counts every lot once, including fully rejected lots."""
    scoring = Scoring.open(spark, source, settings.for_all_families)
    rates = lots.compute_strict_pass_rates(
        load_lots(spark, source, settings, history),
        scoring.pass_rates,
        settings.first_day,
    )
    return filter_by_items(rates, scoring.items)


def rolling_pass_rates(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    history: str | None = None,
    days: int = 366,
) -> DataFrame:
    """Compute each supplier's pass rate over the lookback window before each calendar day, for trend charts."""
    first_day = settings.as_of_day - timedelta(days=days - 1)
    last_day = settings.as_of_day
    return lots.compute_rolling_pass_rates(
        load_lots(spark, source, settings, history),
        settings.lookback_days,
        first_day,
        last_day,
    )


def lot_failure_control_chart(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    history: str | None = None,
    min_baseline_lots: int = 20,
    sigmas: float = 3.0,
) -> DataFrame:
    """Flag weeks in which a supplier's faulty lot rate exceeds the upper control limit based on its own history."""
    return lots.build_control_chart(
        load_lots(spark, source, settings, history), min_baseline_lots, sigmas
    )


def faulty_lot_streaks(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    history: str | None = None,
    min_lots: int = 3,
) -> DataFrame:
    """Find streaks of consecutive faulty lots per supplier and item, which can justify tightened inspection."""
    return lots.find_faulty_streaks(
        load_lots(spark, source, settings, history), min_lots
    )


def lot_audit_sample(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    history: str | None = None,
    lots_per_supplier: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Draw a reproducible random sample of each supplier's passed lots for re-inspection."""
    return lots.sample_lots_for_audit(
        load_lots(spark, source, settings, history), lots_per_supplier, seed
    )
