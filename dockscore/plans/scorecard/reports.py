"""Price, lead-time and quality reports, and the two scorecards built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dockscore.operators import scorecard
from dockscore.operators.joins import union_by_name
from dockscore.operators.lead_time import sweep_lead_time_standards
from dockscore.operators.selection import ITEM_SUPPLIER_KEY, filter_by_items
from dockscore.plans.scoring import Scoring
from dockscore.settings import DEFAULTS, Settings
from dockscore.sources.scratch import materialize
from dockscore.sources.tables import SNAPSHOT_TABLES, Source, open_tables


def price_report(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each supplier's latest price against the item's standard price."""
    return Scoring.open(spark, source, settings).price_scores.select(
        *ITEM_SUPPLIER_KEY, "price_score"
    )


def lead_time_report(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each supplier's deliveries of each item against the standard lead time."""
    return Scoring.open(spark, source, settings).lead_scores.select(
        "supl_id", "item_id", "lead_time_score"
    )


def quality_report(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each supplier's inspection pass rate against the item's standard rate."""
    return Scoring.open(spark, source, settings).quality_scores.select(
        *ITEM_SUPPLIER_KEY, "pass_rate_score"
    )


def scorecard_full(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return price, lead-time, quality and total scores for item-supplier pairs that have all three components."""
    return Scoring.open(spark, source, settings).card


def scorecard_price_lead(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the scorecard based on price and lead time only, which also covers uninspected goods."""
    return Scoring.open(spark, source, settings).price_lead_card


def combined_reports(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Union the lead-time and quality reports with both scorecards, computing each score only once.

    The ``report`` column identifies each row's report. Scores that a report does not include are null.
    """
    scoring = Scoring(
        open_tables(spark, source, settings).require(*SNAPSHOT_TABLES), settings
    )
    price_df, lead_time_df, quality_df = map(
        materialize, (scoring.price_scores, scoring.lead_scores, scoring.quality_scores)
    )
    components = scorecard.select_price_component(
        price_df
    ), scorecard.select_lead_time_component(lead_time_df)
    reports = {
        "lead_time_report": lead_time_df,
        "quality_report": quality_df,
        "scorecard_full": scorecard.build_full_scorecard(
            *components, scorecard.select_quality_component(quality_df)
        ),
        "scorecard_price_lead": scorecard.price_lead_card(*components),
    }

    def align_schema(name: str, report: DataFrame) -> DataFrame:
        scores = {
            score: col(score) if score in report.columns else lit(None)
            for score in scorecard.SCORECARD_VALUE_COLUMNS
        }
        score_columns = [
            value.cast("double").alias(score) for score, value in scores.items()
        ]
        return report.select(
            lit(name).alias("report"), *ITEM_SUPPLIER_KEY, *score_columns
        )

    return union_by_name(
        *[align_schema(name, report) for name, report in reports.items()]
    )


def scorecard_case_blind(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the full scorecard, ignoring case and trailing spaces when matching IDs and codes."""
    return scorecard_full(spark, source, settings.but(ignore_case=True))


def lead_standard_sweep(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    standards: tuple[int, ...] = (10, 14, 18, 21, 30, 45),
) -> DataFrame:
    """Score each item-supplier pair against several lead-time standards and identify the best-fitting one."""
    scoring = Scoring.open(spark, source, settings)
    return filter_by_items(
        sweep_lead_time_standards(scoring.deliveries, standards), scoring.items
    )
