"""Sourcing decisions: potential savings and order allocation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dockscore.models.awards import build_award_offers, allocate_awards
from dockscore.operators import ranking
from dockscore.operators.selection import (
    get_current_order_lines,
    prefilter_recent_lines,
)
from dockscore.plans.scoring import Scoring
from dockscore.plans.sourcing.comparisons import rated_cards
from dockscore.settings import DEFAULTS, Settings
from dockscore.sources.scratch import materialize
from dockscore.sources.tables import ErpTables, Source, open_tables


def _get_recent_order_lines(tables: ErpTables, settings: Settings) -> DataFrame:
    lines = prefilter_recent_lines(tables.headers, tables.lines, settings)
    return get_current_order_lines(tables.headers, lines, settings).filter(
        col("ord_date") >= settings.first_day
    )


def sourcing_savings(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate savings from buying each item from the cheapest supplier that meets delivery and quality standards."""
    scoring = Scoring.open(spark, source, settings)
    order_lines = _get_recent_order_lines(scoring.tables, settings)
    return ranking.compute_savings(
        materialize(scoring.latest_prices),
        scoring.lead_scores,
        scoring.quality_scores,
        order_lines,
    )


def order_award_plan(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    capacity_factor: float = 1.25,
    max_gap: float = 0.0099,
) -> DataFrame:
    """Allocate next-period demand across each item's suppliers to maximize score, subject to capacity constraints."""
    tables = open_tables(spark, source, settings)
    offers = build_award_offers(
        rated_cards(tables, settings), _get_recent_order_lines(tables, settings)
    )
    return allocate_awards(offers, capacity_factor, max_gap)
