"""Supplier comparisons based on scorecards across all product families."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dockscore.models.lead_effects import compute_adjusted_lead_times
from dockscore.models.segments import segment_suppliers
from dockscore.models.strength import fit_strength_ratings
from dockscore.operators import ranking
from dockscore.operators.selection import prefilter_recent_lines, purchases, with_family
from dockscore.plans.delivery.fulfilment import load_deliveries
from dockscore.plans.scoring import Scoring
from dockscore.settings import DEFAULTS, Settings
from dockscore.sources.scratch import materialize
from dockscore.sources.tables import ErpTables, Source, open_tables


def rated_cards(tables: ErpTables, settings: Settings) -> DataFrame:
    """Materialize the scorecards for all families and return the rows with a non-null total score."""
    return materialize(Scoring(tables, settings.for_all_families).card).filter(
        col("total_score").isNotNull()
    )


def _build_supplier_scorecards(tables: ErpTables, settings: Settings) -> DataFrame:
    lines = prefilter_recent_lines(tables.headers, tables.lines, settings)
    recent_purchases = purchases(tables.headers, lines, settings).filter(
        col("ord_date") >= settings.first_day
    )
    return ranking.build_supplier_scorecards(
        rated_cards(tables, settings), recent_purchases
    )


def item_supplier_ranking(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank each item's suppliers and flag those that are dominated (a competitor matches or exceeds every score)."""
    return ranking.rank_item_suppliers(
        rated_cards(open_tables(spark, source, settings), settings)
    )


def supplier_score_rollup(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one spend-weighted scorecard per supplier, ranked company-wide."""
    return ranking.rank_suppliers(
        _build_supplier_scorecards(open_tables(spark, source, settings), settings)
    )


def score_correlations(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Correlate scores per family and overall to show whether cheaper suppliers have worse delivery or quality."""
    tables = open_tables(spark, source, settings)
    return ranking.compute_score_correlations(
        with_family(rated_cards(tables, settings), tables.items)
    )


def supplier_segments(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    segments: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Segment suppliers by their price, lead-time and quality profile."""
    return segment_suppliers(
        _build_supplier_scorecards(open_tables(spark, source, settings), settings),
        segments,
        seed,
    )


def supplier_strength_ratings(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    prior_contests: int = 10,
) -> DataFrame:
    """Rate all suppliers on a common scale from pairwise comparisons, adjusting for competitor strength."""
    return fit_strength_ratings(
        rated_cards(open_tables(spark, source, settings), settings), prior_contests
    )


def supplier_lead_effects(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    history: str | None = None,
    penalty: float = 10.0,
) -> DataFrame:
    """Estimate each supplier's lead time, adjusted for its item mix."""
    is_valid_observation = (
        col("supl_id").isNotNull()
        & (col("lead_days") >= 0)
        & (col("first_date") < settings.as_of_day)
    )
    return compute_adjusted_lead_times(
        load_deliveries(spark, source, settings, history).filter(is_valid_observation),
        penalty,
    )
