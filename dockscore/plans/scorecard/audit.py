"""Data quality checks to review before publishing a scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dockscore.models import bootstrap
from dockscore.operators import audits
from dockscore.operators.joins import anti_join
from dockscore.operators.receipts import (
    DUPLICATE_POSTING_SECONDS,
    find_duplicate_postings,
)
from dockscore.operators.selection import filter_current_revisions, filter_by_items
from dockscore.plans.scoring import Scoring
from dockscore.settings import DEFAULTS, Settings
from dockscore.sources.schemas import INVENTORY_LOG, NON_REPORT_COLUMNS
from dockscore.sources.scratch import materialize
from dockscore.sources.tables import Source


def scorecard_coverage_gaps(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return item-supplier pairs excluded from the full scorecard, with the missing score and the reason."""
    scoring = Scoring.open(spark, source, settings)
    gaps = audits.find_coverage_gaps(
        scoring.order_totals,
        scoring.order_tallies,
        scoring.lot_receipts,
        scoring.lot_moves,
    )
    return filter_by_items(gaps, scoring.items)


def unreasonable_scores(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return scores that are undefined or derived from invalid values."""
    scoring = Scoring.open(spark, source, settings)
    return audits.audit_scores(
        scoring.price_scores, scoring.lead_scores, scoring.quality_scores
    )


def unscored_receipts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return recent receipts that match no order in the lead-time report, with the reason for each."""
    scoring = Scoring.open(spark, source, settings)
    return audits.find_unscored_receipts(
        scoring.tables.log, scoring.tables.headers, scoring.order_lines, settings
    )


def double_counting_impact(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return item-supplier pairs whose scorecard changes after deduplication.

    Deduplication removes superseded revisions, re-sent rows and duplicate postings.
    """
    baseline = Scoring.open(spark, source, settings)
    tables = baseline.tables
    duplicate_ids = materialize(
        find_duplicate_postings(tables.log, settings, DUPLICATE_POSTING_SECONDS).select(
            "entry_id"
        )
    )
    null_columns = {
        name: lit(None).cast(INVENTORY_LOG[name].dataType)
        for name in NON_REPORT_COLUMNS["inventory_log"]
    }
    entries = baseline.scored_entries.withColumns(
        null_columns | {"entry_id": col("entry_id")}
    ).distinct()
    deduplicated_tables = tables.replace(
        po_headers=filter_current_revisions(tables.headers, tables.headers),
        inventory_log=materialize(anti_join(entries, duplicate_ids)),
    )
    return audits.compare_scorecards(
        baseline.card, Scoring(deduplicated_tables, settings).card
    )


def score_confidence(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    replays: int = 500,
    seed: int = 0,
) -> DataFrame:
    """Bootstrap a confidence interval for each total score and the probability that a supplier is best for its item.

    Each of the ``replays`` replicates resamples every supplier's orders and lots with replacement, at the original
    sample size, and rescores the item. ``low_total`` and ``high_total`` are the 5% and 95% quantiles of the
    bootstrap totals. ``best_chance`` is the fraction of replicates in which the supplier ranks first, with ties split.
    """
    scoring = Scoring.open(spark, source, settings)
    card = materialize(scoring.card.filter(col("total_score").isNotNull()))
    items = card.select("item_id").distinct()
    orders = filter_by_items(scoring.order_scores, items)
    lots = filter_by_items(scoring.lots, items)
    return bootstrap.summarize_bootstrap(
        bootstrap.compute_bootstrap_totals(card, orders, lots, replays, seed), replays
    )
