"""Price history and trends, computed from the output of ``selection.purchases``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lag,
    last,
    lead,
    lit,
    median,
    product,
    try_divide,
    when,
)

from dockscore.functions.dates import month_start
from dockscore.functions.numbers import zero_if_null, sum_where
from dockscore.operators.joins import join_lookup, union_by_name
from dockscore.operators.ordering import (
    dispatch_by_group_size,
    get_max_row_per_key,
    lag_one_month,
)
from dockscore.operators.quantiles import (
    compute_medians,
    median_positions,
    compute_order_statistics,
)
from dockscore.operators.selection import ITEM_SUPPLIER_KEY
from dockscore.operators.skew import salted_lookup
from dockscore.sources.scratch import materialize


def build_price_periods(purchases: DataFrame) -> DataFrame:
    """Build contiguous price periods (SCD Type 2) per supplier and item, using each day's last purchase price."""
    daily_prices = get_max_row_per_key(
        purchases, [*ITEM_SUPPLIER_KEY, "ord_date"], ["poh_id", "pod_id", "price"]
    )
    daily_window = Window.partitionBy(*ITEM_SUPPLIER_KEY).orderBy("ord_date")
    change_date = when(
        ~col("price").eqNullSafe(lag("price").over(daily_window)), col("ord_date")
    )
    periods = (
        daily_prices.withColumn("start", change_date)
        .withColumn("valid_from", F.max("start").over(daily_window))
        .groupBy(*ITEM_SUPPLIER_KEY, "valid_from", "price")
        .agg(count("*").alias("order_days"))
    )
    period_window = Window.partitionBy(*ITEM_SUPPLIER_KEY).orderBy("valid_from")
    return periods.select(
        "supl_id",
        "item_id",
        "valid_from",
        lead("valid_from").over(period_window).alias("valid_to"),
        "price",
        lag("price").over(period_window).alias("previous_price"),
        "order_days",
    )


def with_effective_price(
    df: DataFrame, date_column: str, periods: DataFrame
) -> DataFrame:
    """As-of join: add the ``price`` in effect on ``date_column``, or null. Expects one row per item, supplier and date.

    Both sides are unioned into one timeline per item and supplier, which avoids comparing each date with every period.
    """
    timeline = union_by_name(
        periods.select(
            *ITEM_SUPPLIER_KEY,
            col("valid_from").alias(date_column),
            col("price").alias("new_price"),
        ),
        df,
    )
    as_of_window = Window.partitionBy(*ITEM_SUPPLIER_KEY).orderBy(date_column)
    forward_filled = timeline.withColumn(
        "price", last("new_price", ignorenulls=True).over(as_of_window)
    )
    return forward_filled.filter(col("new_price").isNull()).select(*df.columns, "price")


def compute_rejection_costs(lots: DataFrame, periods: DataFrame) -> DataFrame:
    """Compute the value of received and rejected goods per supplier and month, priced as of the receipt date."""
    daily_totals = (
        lots.filter(col("supl_id").isNotNull())
        .groupBy(*ITEM_SUPPLIER_KEY, "received_date")
        .agg(
            count("*").alias("lots"),
            F.sum("received_qty").alias("received_qty"),
            F.sum(greatest("rejected_qty", lit(0))).alias("rejected_qty"),
        )
    )
    price = col("price").cast("double")
    monthly_totals = (
        with_effective_price(daily_totals, "received_date", periods)
        .groupBy("supl_id", month_start("received_date").alias("receipt_month"))
        .agg(
            F.sum("lots").alias("lots"),
            sum_where(price.isNull(), col("lots")).alias("unpriced_lots"),
            zero_if_null(F.sum(price * col("received_qty"))).alias("received_value"),
            zero_if_null(F.sum(price * col("rejected_qty"))).alias("rejected_value"),
        )
    )
    return monthly_totals.withColumn(
        "rejected_share", try_divide("rejected_value", "received_value")
    )


def find_price_outliers(
    purchases: DataFrame, min_purchases: int, mad_threshold: int
) -> DataFrame:
    """Find prices more than ``mad_threshold`` median absolute deviations and more than 50% from their item's median."""
    lines = materialize(
        purchases.select("poh_id", "pod_id", "item_id", "supl_id", "price")
    )
    item_medians = compute_medians(lines, ["item_id"], "price").filter(
        col("size") >= min_purchases
    )
    median_price = col("median_price")
    mad = col("median_deviation")
    distance = col("distance")
    twice_max_distance = (
        greatest(col("highest") - col("median"), col("median") - col("lowest")) * 2
    )
    candidate_items = materialize(
        item_medians.filter(twice_max_distance > col("median")).select(
            "item_id", "size", "median"
        )
    )
    with_median = salted_lookup(
        lines, candidate_items, ["item_id"], "size", col("poh_id")
    ).drop("size")
    with_distance = with_median.toDF(*lines.columns, "median_price").withColumn(
        "distance", F.abs(col("price") - median_price)
    )
    item_mads = compute_medians(with_distance, ["item_id"], "distance").select(
        "item_id", col("median").alias("median_deviation")
    )
    return (
        join_lookup(
            with_distance.filter(distance * 2 > median_price), item_mads, ["item_id"]
        )
        .filter(distance > mad * mad_threshold)
        .select(*lines.columns, median_price.cast("double"), mad.cast("double"))
    )


def compute_price_index(purchases: DataFrame) -> DataFrame:
    """Compute a chained Laspeyres index per supplier from monthly median prices, weighted by prior-month quantities."""
    keys = [*ITEM_SUPPLIER_KEY, "order_month"]
    lines = purchases.select(
        *ITEM_SUPPLIER_KEY,
        month_start("ord_date").alias("order_month"),
        "ordered",
        "price",
    )
    quantity = F.sum("ordered").cast("double").alias("quantity")

    def aggregate_small_groups(small_df: DataFrame) -> DataFrame:
        return small_df.groupBy(*keys).agg(median("price").alias("median"), quantity)

    def aggregate_large_groups(large_df: DataFrame) -> DataFrame:
        medians = compute_medians(large_df, keys, "price").select(
            *keys, col("median").cast("double")
        )
        return medians.join(large_df.groupBy(*keys).agg(quantity), keys)

    baskets = dispatch_by_group_size(
        lines, keys, aggregate_small_groups, aggregate_large_groups
    )
    weight = lag_one_month("quantity", ITEM_SUPPLIER_KEY, "order_month")
    costs = baskets.withColumns(
        {
            "cost_now": weight * col("median"),
            "cost_before": weight
            * lag_one_month("median", ITEM_SUPPLIER_KEY, "order_month"),
        }
    )
    monthly_links = costs.groupBy("supl_id", "order_month").agg(
        count("cost_before").alias("matched_items"),
        (F.sum("cost_now") / F.sum("cost_before")).alias("month_link"),
    )
    chained_index = product(coalesce("month_link", lit(1.0))).over(
        Window.partitionBy("supl_id").orderBy("order_month")
    )
    return monthly_links.withColumn("price_index", 100 * chained_index)


def compute_long_run_standards(purchases: DataFrame) -> DataFrame:
    """Compute a standard price per item from all its purchases, using the lower median when the count is even."""
    standards = compute_order_statistics(
        purchases, ["item_id"], "price", median_positions()
    ).select(
        "item_id",
        col("size").alias("line_count"),
        col("lowest").alias("min_price"),
        col("highest").alias("max_price"),
        col("lower_middle").alias("median_price"),
    )
    standard_sum = col("min_price") + col("max_price") + col("median_price")
    return standards.withColumn("standard_price", standard_sum.cast("double") / 3)
