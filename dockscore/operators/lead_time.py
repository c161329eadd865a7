"""Lead-time scoring. ``by`` lists additional grouping columns, used to score several runs at once.

Only deliveries are scored: orders without a receipt have no row. Every placed revision of an order is counted,
as are duplicate (re-sent) log rows. Use the delivery history for a view without these effects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    row_number,
    when,
)

from dockscore.functions.numbers import rounded_ratio, sum_where
from dockscore.functions.scores import receipt_score, round_score
from dockscore.operators.joins import join_lookup, anti_join
from dockscore.operators.selection import (
    ORDER_ITEM_KEY,
    ITEM_SUPPLIER_KEY,
    parse_and_filter_dates,
    get_order_receipts,
)
from dockscore.settings import Settings
from dockscore.sources.schemas import UNIT_PRICE

SCORED_ORDER_KEYS = ["poh_id", "supl_id", "item_id"]


def order_totals(order_lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute whole-unit totals and the mean price per order, order date, supplier and item, across revisions."""
    return order_lines.groupBy(*by, "poh_id", "ord_date", "supl_id", "item_id").agg(
        F.sum("ordered").cast("long").alias("total_ordered"),
        F.sum("received").cast("long").alias("total_received"),
        rounded_ratio(F.sum("price"), count("price"), UNIT_PRICE).alias("avg_price"),
    )


def select_whole_unit_receipts(
    log: DataFrame, settings: Settings, by: Sequence[str] = ()
) -> DataFrame:
    """Select order receipts with quantities truncated to whole units, so a return of under one unit is ignored."""
    return parse_and_filter_dates(
        get_order_receipts(log, settings), "tran_date"
    ).select(
        *by,
        *ORDER_ITEM_KEY,
        col("tran_date").alias("received_date"),
        col("qty").cast("long").alias("received_qty"),
    )


def join_receipts_to_totals(totals: DataFrame, receipts: DataFrame) -> DataFrame:
    """Join each receipt to the totals for its order and item."""
    return receipts.join(totals, ORDER_ITEM_KEY).select(
        *totals.columns, "received_date", "received_qty"
    )


def _aggregate_daily_receipts(receipts: DataFrame, keys: Sequence[str]) -> DataFrame:
    quantity = col("received_qty")
    return receipts.groupBy(*keys, "received_date").agg(
        count("*").alias("receipts"),
        F.sum(quantity).alias("received_qty"),
        count_if(quantity < 0).alias("return_rows"),
        sum_where(quantity < 0, -quantity).alias("returned_qty"),
    )


def _with_lead_days(df: DataFrame) -> DataFrame:
    return df.withColumn("lead_days", datediff("received_date", "ord_date"))


def build_daily_deliveries(
    totals: DataFrame, receipts: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Pre-aggregate receipts by order-item, day and ``extra_keys``, then join them to the order totals.

    Scores are linear in the quantity, so pre-aggregating does not change them, and it limits an order-item to
    one row per day however many receipts it has.
    """
    return _with_lead_days(
        _aggregate_daily_receipts(receipts, [*extra_keys, *ORDER_ITEM_KEY]).join(
            totals, ORDER_ITEM_KEY
        )
    )


def aggregate_tracked_deliveries(tracked_receipts: DataFrame) -> DataFrame:
    """Aggregate stored receipts, already joined to their order totals, into daily deliveries."""
    return _with_lead_days(
        _aggregate_daily_receipts(
            tracked_receipts, [*SCORED_ORDER_KEYS, "ord_date", "total_ordered"]
        )
    )


def _receipt_score_expr(standard_days: Column | int) -> Column:
    return receipt_score(
        col("lead_days"), col("received_qty"), col("total_ordered"), lit(standard_days)
    )


def order_tallies(
    deliveries: DataFrame, standard_days: Column | int, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate receipts, returns and score per order, supplier and item, including order-items with returns."""
    return deliveries.groupBy(*by, *SCORED_ORDER_KEYS).agg(
        F.sum("receipts").alias("receipts"),
        F.min("lead_days").alias("min_lead_days"),
        F.max("lead_days").alias("max_lead_days"),
        F.sum("received_qty").alias("received_qty"),
        F.sum(_receipt_score_expr(standard_days)).alias("order_score"),
        F.sum("return_rows").alias("return_rows"),
    )


def exclude_returned(order_stats: DataFrame) -> DataFrame:
    """Filter out order-items with a return. Each row aggregates all receipts of its order-item, so no join is needed."""
    return order_stats.filter(col("return_rows") == 0).drop("return_rows")


def lead_scores(order_scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the unweighted mean of the order scores per supplier and item."""
    return order_scores.groupBy(*by, "supl_id", "item_id").agg(
        avg("order_score").alias("lead_time_score"), count("*").alias("scored_orders")
    )


def get_returned_orders(deliveries: DataFrame) -> DataFrame:
    """List the order-items excluded from scoring due to returns, with their delivered and returned quantities."""
    returns = deliveries.groupBy(*SCORED_ORDER_KEYS).agg(
        F.sum("return_rows").alias("return_rows"),
        F.min(when(col("return_rows") > 0, col("received_date"))).alias(
            "first_return_date"
        ),
        F.sum("returned_qty").alias("returned_qty"),
        (F.sum("received_qty") + F.sum("returned_qty")).alias("delivered_qty"),
    )
    return returns.filter(col("return_rows") > 0)


def compute_receipt_scores(
    totals: DataFrame, receipts: DataFrame, standard_days: int
) -> DataFrame:
    """Compute the lead days and score contribution of each receipt that counts towards a score."""
    returned_keys = (
        receipts.filter(col("received_qty") < 0).select(*ORDER_ITEM_KEY).distinct()
    )
    eligible_receipts = _with_lead_days(
        receipts.join(anti_join(totals, returned_keys), ORDER_ITEM_KEY)
    )
    return eligible_receipts.select(
        "entry_id",
        *SCORED_ORDER_KEYS,
        "ord_date",
        "received_date",
        "lead_days",
        "received_qty",
        "total_ordered",
        _receipt_score_expr(standard_days).alias("receipt_score"),
    )


def sweep_lead_time_standards(
    deliveries: DataFrame, standards: Sequence[int]
) -> DataFrame:
    """Score each item-supplier pair under every standard; ``is_best`` flags its highest, shortest standard on ties."""
    by = ["standard_days"]
    exploded = deliveries.withColumn(
        "standard_days", explode(lit(sorted(set(standards))))
    )
    scores = lead_scores(
        exclude_returned(order_tallies(exploded, col("standard_days"), by)), by
    )
    score = col("lead_time_score")
    rank_window = Window.partitionBy(*ITEM_SUPPLIER_KEY).orderBy(
        round_score(score).desc(), "standard_days"
    )
    is_best = score.isNotNull() & (row_number().over(rank_window) == 1)
    return scores.select(
        "standard_days", "supl_id", "item_id", score, is_best.alias("is_best")
    )


def score_by_item_standard(
    deliveries: DataFrame, standards: DataFrame, flat_days: int
) -> DataFrame:
    """Score each item-supplier pair against both its item's ``standard_days`` and the flat standard.

    Items missing from ``standards`` fall back to ``flat_days``.
    """
    standard = coalesce("standard_days", lit(flat_days))
    orders = (
        join_lookup(deliveries, standards, ["item_id"], "left")
        .groupBy(*SCORED_ORDER_KEYS, standard.alias("standard_days"))
        .agg(
            F.sum(_receipt_score_expr(standard)).alias("own"),
            F.sum(_receipt_score_expr(flat_days)).alias("flat"),
            F.sum("return_rows").alias("return_rows"),
        )
    )
    grouped = exclude_returned(orders).groupBy("supl_id", "item_id", "standard_days")
    return grouped.agg(
        avg("own").alias("lead_time_score"), avg("flat").alias("flat_score")
    )
