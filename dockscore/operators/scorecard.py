"""Build scorecards from component scores and compare two scorecards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when
from pyspark.sql.types import DecimalType

from dockscore.functions.scores import (
    THREE_SCORE_TOTAL_TYPE,
    TWO_SCORE_TOTAL_TYPE,
    mean_score,
    stored_lead_score,
)
from dockscore.operators.joins import union_by_name
from dockscore.operators.selection import ITEM_SUPPLIER_KEY

SCORE_COLUMNS = ["price_score", "lead_time_score", "pass_rate_score"]
SCORECARD_VALUE_COLUMNS = [*SCORE_COLUMNS, "total_score"]


def select_price_component(
    price_scores: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    return price_scores.select(*group_cols, *ITEM_SUPPLIER_KEY, "price_score")


def select_lead_time_component(
    lead_scores: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    return lead_scores.select(
        *group_cols,
        *ITEM_SUPPLIER_KEY,
        stored_lead_score(col("lead_time_score")).alias("lead_time_score"),
    )


def select_quality_component(
    quality_scores: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    return quality_scores.select(
        *group_cols, *ITEM_SUPPLIER_KEY, col("stored_score").alias("pass_rate_score")
    )


def build_full_scorecard(
    price: DataFrame,
    lead_time: DataFrame,
    quality: DataFrame,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return item-supplier pairs that have all three components, with their mean as ``total_score``."""
    return _combine_components(
        [price, lead_time, quality], THREE_SCORE_TOTAL_TYPE, group_cols
    )


def price_lead_card(
    price: DataFrame, lead_time: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return item-supplier pairs that have price and lead-time components, with their mean as ``total_score``."""
    return _combine_components([price, lead_time], TWO_SCORE_TOTAL_TYPE, group_cols)


def _combine_components(
    components: list[DataFrame], total_type: DecimalType, group_cols: Sequence[str]
) -> DataFrame:
    """Combine component scores, dropping pairs with a null supplier. Any null score makes the total null.

    Uses a union and aggregation instead of a join. A join would push its not-null supplier filter down to the
    scans for the scores but not those for their standards, so the two could no longer share one table scan.
    """
    score_cols = SCORE_COLUMNS[: len(components)]
    pairs = (
        union_by_name(*components)
        .groupBy(*group_cols, *ITEM_SUPPLIER_KEY)
        .agg(
            count("supl_id").alias("parts"),
            *[F.max(score).alias(score) for score in score_cols],
        )
    )
    total = mean_score([col(score) for score in score_cols], total_type)
    return pairs.filter(col("parts") == len(components)).select(
        *group_cols, *ITEM_SUPPLIER_KEY, *score_cols, total.alias("total_score")
    )


def compare_cards(old_scorecard: DataFrame, new_scorecard: DataFrame) -> DataFrame:
    """Diff two scorecards, returning ``old`` and ``new`` score structs and a ``merge_action`` for each pair."""
    old_scores = old_scorecard.select(
        *ITEM_SUPPLIER_KEY, struct(*SCORECARD_VALUE_COLUMNS).alias("old")
    )
    new_scores = new_scorecard.select(
        *ITEM_SUPPLIER_KEY, struct(*SCORECARD_VALUE_COLUMNS).alias("new")
    )
    action = (
        when(col("old").isNull(), "insert")
        .when(col("new").isNull(), "delete")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("update")
    )
    return old_scores.join(new_scores, ITEM_SUPPLIER_KEY, "full").withColumn(
        "merge_action", action
    )
