"""Spend analysis on the output of ``selection.purchases``. Spend comparisons use exact decimals."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    grouping_id,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

from dockscore.functions.dates import month_start
from dockscore.functions.numbers import zero_if_null
from dockscore.operators.joins import join_lookup, union_by_name
from dockscore.operators.ordering import (
    RunningAggregate,
    running_sum,
    with_running_aggregates,
)
from dockscore.operators.selection import ITEM_SUPPLIER_KEY, with_family
from dockscore.operators.skew import salted_lookup
from dockscore.sources.scratch import materialize

# An item gets the first class whose threshold exceeds the cumulative spend percentage of higher-ranked items.
SPEND_CLASS_THRESHOLDS = {"A": 80, "B": 95}
_SPEND_DECIMALS = 11


def rollup(purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Roll up spend and exact counts by family, supplier and month; ``depth`` is the number of grouping levels.

    Lines are pre-aggregated per item and orders counted per family, so only those aggregates are expanded for
    each depth. An order has one supplier and one month, so order counts are additive within a family.
    """
    levels = ["family", "supl_id", "order_month"]
    depth = (len(levels) - bit_count(grouping_id())).alias("depth")
    lines = materialize(
        purchases.select(
            "poh_id",
            *ITEM_SUPPLIER_KEY,
            month_start("ord_date").alias("order_month"),
            "spend",
        )
    )
    item_families = materialize(with_family(lines.groupBy("item_id").count(), items))

    def join_family(df: DataFrame, salt_by: str) -> DataFrame:
        return salted_lookup(df, item_families, ["item_id"], "count", col(salt_by))

    monthly_totals = lines.groupBy(*ITEM_SUPPLIER_KEY, "order_month").agg(
        F.sum("spend").alias("spend"), count("*").alias("lines")
    )
    spend_aggs = (
        F.sum("spend").cast("double"),
        F.sum("lines"),
        count_distinct("item_id"),
    )
    spend_rollup = (
        join_family(monthly_totals, "supl_id").rollup(*levels).agg(depth, *spend_aggs)
    )
    order_counts = (
        join_family(lines, "poh_id")
        .select(*levels, "poh_id")
        .distinct()
        .groupBy(*levels)
        .count()
    )
    partial_metrics = union_by_name(
        spend_rollup.toDF(*levels, "depth", "spend", "line_count", "item_count"),
        order_counts.rollup(*levels)
        .agg(depth, F.sum("count").alias("order_count"))
        .filter(col("depth") > 0),
        lines.groupBy(lit(0).alias("depth")).agg(
            count_distinct("poh_id").alias("order_count")
        ),
    )
    metric_cols = ["spend", "line_count", "order_count", "item_count"]
    return partial_metrics.groupBy("depth", *levels).agg(
        *[F.max(name).alias(name) for name in metric_cols]
    )


def classify_items_by_spend(purchases: DataFrame) -> DataFrame:
    """Rank items by spend and assign ABC classes based on the cumulative share of higher-ranked items."""
    item_totals = materialize(
        purchases.groupBy("item_id").agg(F.sum("spend").alias("spend"))
    )
    total_spend = item_totals.agg(F.sum("spend")).first()[0] or Decimal(0)
    spend = col("spend")
    spend_before = col("spend_before")
    running_spend = RunningAggregate(
        spend, F.sum, lambda acc, x: _add_spend(zero_if_null(acc), zero_if_null(x))
    )
    ranked = with_running_aggregates(
        item_totals,
        [],
        [spend.desc(), "item_id"],
        items_before=running_sum(lit(1)),
        spend_before=running_spend,
    )
    class_exprs = [
        when(spend_before < _compute_spend_threshold(total_spend, percent), name)
        for name, percent in SPEND_CLASS_THRESHOLDS.items()
    ]
    return ranked.select(
        "item_id",
        spend.cast("double"),
        (col("items_before") + 1).alias("spend_rank"),
        try_divide(
            _add_spend(spend_before, spend).cast("double"),
            lit(total_spend).cast("double"),
        ).alias("cumulative_share"),
        coalesce(*class_exprs, lit("C")).alias("spend_class"),
    )


def _add_spend(left: Column, right: Column) -> Column:
    """Add two amounts, narrowed to precision 37 if they fit, since Spark drops a decimal place at precision 38."""
    narrow_type = DecimalType(37, _SPEND_DECIMALS)
    wide_type = DecimalType(38, _SPEND_DECIMALS)
    return coalesce(
        left.try_cast(narrow_type) + right.try_cast(narrow_type),
        (left + right).cast(wide_type),
    )


def _compute_spend_threshold(total: Decimal, percent: int) -> Decimal:
    """Return the smallest representable spend that is at least ``percent`` percent of ``total``.

    Uses integer arithmetic because Spark would round the decimal product.
    """
    numerator, denominator = total.as_integer_ratio()
    unscaled_value = -(
        -numerator * percent * 10**_SPEND_DECIMALS // (denominator * 100)
    )
    return Decimal(f"{unscaled_value}E-{_SPEND_DECIMALS}")


def compute_supply_concentration(purchases: DataFrame) -> DataFrame:
    """Compute each item's top supplier, Herfindahl index, and share of the total spend with that supplier."""
    pair_totals = purchases.groupBy(*ITEM_SUPPLIER_KEY).agg(
        F.sum("spend").alias("spend")
    )
    spend = col("spend").cast("double")
    item_stats = pair_totals.groupBy("item_id").agg(
        count("*").alias("suppliers"),
        F.min(
            struct((-col("spend")).alias("order"), "supl_id", spend.alias("top_spend"))
        ).alias("top"),
        F.sum("spend").cast("double").alias("item_spend"),
        F.sum(spend * spend).alias("squares"),
    )
    supplier_totals = pair_totals.groupBy("supl_id").agg(
        F.sum("spend").cast("double").alias("supplier_spend")
    )
    top_spend = col("top_spend")
    item_spend = col("item_spend")
    return join_lookup(
        item_stats.select("*", "top.*"), supplier_totals, ["supl_id"]
    ).select(
        "item_id",
        "suppliers",
        col("supl_id").alias("top_supl_id"),
        (top_spend / item_spend).alias("top_share"),
        (col("squares") / (item_spend * item_spend)).alias("concentration"),
        (top_spend / col("supplier_spend")).alias("top_supplier_reliance"),
    )
