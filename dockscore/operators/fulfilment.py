"""Delivery history per order item and the fulfilment metrics derived from it."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    datediff,
    desc,
    greatest,
    inline,
    lit,
    product,
    struct,
    when,
)

from dockscore.functions.dates import month_start
from dockscore.functions.numbers import (
    QUANTITY_SUM_TYPE,
    QUANTITY_TOTAL_TYPE,
    zero_if_null,
    sum_where,
)
from dockscore.operators.ordering import lag_one_month
from dockscore.operators.quantiles import compute_lead_day_percentiles
from dockscore.operators.selection import (
    ORDER_ITEM_KEY,
    get_current_order_lines,
    parse_and_filter_dates,
    deduplicate_entries,
    get_order_receipts,
)
from dockscore.settings import Settings

# Inclusive upper bound, in days, of each overdue age band; the first band starts after the lead-time standard.
AGE_BAND_UPPER_BOUNDS = (28, 38, 90)


def build_delivery_history(
    headers: DataFrame, lines: DataFrame, transaction_log: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per order item, received or not, using one revision per order and deduplicated log entries."""
    order_items = (
        get_current_order_lines(headers, lines, settings)
        .groupBy(*ORDER_ITEM_KEY, "supl_id", "ord_date")
        .agg(F.sum("ordered").alias("ordered_qty"))
    )
    qty, tran_date = col("qty"), col("tran_date")
    receipts = parse_and_filter_dates(
        get_order_receipts(transaction_log, settings).filter(qty.isNotNull()),
        "tran_date",
    )
    daily_totals = (
        deduplicate_entries(receipts, *ORDER_ITEM_KEY, tran_date, qty)
        .groupBy(*ORDER_ITEM_KEY, tran_date)
        .agg(
            sum_where(qty > 0, qty).alias("delivered"),
            sum_where(qty < 0, -qty).alias("returned"),
        )
    )
    running_net_qty = F.sum(col("delivered") - col("returned")).over(
        Window.partitionBy(*ORDER_ITEM_KEY).orderBy(tran_date)
    )
    first_date = F.min(when(col("delivered") > 0, tran_date))
    return (
        order_items.join(
            daily_totals.withColumn("net_qty", running_net_qty), ORDER_ITEM_KEY, "left"
        )
        .groupBy(*order_items.columns)
        .agg(
            zero_if_null(F.sum("delivered"))
            .cast(QUANTITY_SUM_TYPE)
            .alias("delivered_qty"),
            zero_if_null(F.sum("returned"))
            .cast(QUANTITY_SUM_TYPE)
            .alias("returned_qty"),
            first_date.alias("first_date"),
            datediff(first_date, "ord_date").alias("lead_days"),
            F.min(when(col("net_qty") >= col("ordered_qty"), tran_date)).alias(
                "complete_date"
            ),
        )
    )


def compute_overdue_aging(history: DataFrame, settings: Settings) -> DataFrame:
    """Summarise outstanding orders older than the lead-time standard by supplier and age band."""
    age_days = datediff(lit(settings.as_of_day), "ord_date")
    outstanding_qty = col("ordered_qty") - col("delivered_qty") + col("returned_qty")
    upper_bounds = [
        end for end in AGE_BAND_UPPER_BOUNDS if end > settings.lead_standard_days
    ]
    lower_bounds = [end + 1 for end in (settings.lead_standard_days, *upper_bounds)]
    closed_bands = [
        when(age_days <= end, f"{start}-{end}")
        for start, end in zip(lower_bounds, upper_bounds, strict=False)
    ]
    age_band = coalesce(*closed_bands, lit(f"{lower_bounds[-1]}+"))
    return (
        history.filter((age_days > settings.lead_standard_days) & (outstanding_qty > 0))
        .groupBy("supl_id", age_band.alias("age_band"))
        .agg(
            count("*").alias("order_items"),
            count_distinct("poh_id").alias("order_count"),
            count_if(col("delivered_qty") == 0).alias("never_delivered"),
            F.sum(outstanding_qty).cast(QUANTITY_TOTAL_TYPE).alias("outstanding_qty"),
            F.min("ord_date").alias("oldest_ord_date"),
        )
    )


def compute_on_time_in_full(history: DataFrame, settings: Settings) -> DataFrame:
    """Return the share of orders with every item fully delivered within the standard, per supplier and month."""
    standard_days = settings.lead_standard_days
    due_items = history.filter(
        col("ord_date") < settings.as_of_day - timedelta(days=standard_days)
    )
    orders = due_items.groupBy(
        "supl_id", month_start("ord_date").alias("order_month"), "poh_id"
    ).agg(
        count("*").alias("items"),
        count_if(datediff("complete_date", "ord_date") <= standard_days).alias("met"),
    )
    monthly_totals = orders.groupBy("supl_id", "order_month").agg(
        F.sum("items").alias("order_items"),
        F.sum("met").alias("order_items_met"),
        count("*").alias("order_count"),
        count_if(col("met") == col("items")).alias("orders_met"),
    )
    monthly_rates = monthly_totals.withColumn(
        "otif_rate", col("orders_met") / col("order_count")
    )
    return monthly_rates.withColumn(
        "previous_rate", lag_one_month("otif_rate", ["supl_id"], "order_month")
    )


def compute_item_percentiles(history: DataFrame, settings: Settings) -> DataFrame:
    """Return each item's p50, p90 and p95 days to first delivery, weighted by delivered quantity."""
    lead_days = col("lead_days")
    weight = col("weight")
    histogram = (
        history.filter(lead_days >= 0)
        .groupBy("item_id", lead_days)
        .agg(count("*").alias("rows"), F.sum("delivered_qty").alias("weight"))
    )
    total_weight = F.sum(weight).cast("double")
    item_stats = compute_lead_day_percentiles(
        histogram,
        ["item_id"],
        "weight",
        [50, 90, 95],
        F.sum("rows").alias("order_items"),
        F.sum(weight).alias("delivered_qty"),
        (F.sum(weight * lead_days) / total_weight).alias("mean_days"),
        (
            sum_where(lead_days <= settings.lead_standard_days, weight) / total_weight
        ).alias("within_standard"),
    )
    return item_stats.select(
        "item_id",
        "order_items",
        "delivered_qty",
        "p50_days",
        "p90_days",
        "p95_days",
        "mean_days",
        "within_standard",
    )


def compute_item_standard_days(
    history: DataFrame, settings: Settings, min_orders: int
) -> DataFrame:
    """Return each item's lead-time standard: the median (at least one day) of orders before the look-back window."""
    baseline_stats = compute_item_percentiles(
        history.filter(col("ord_date") < settings.first_day), settings
    )
    standard_days = greatest("p50_days", lit(1)).alias("standard_days")
    return baseline_stats.filter(col("order_items") >= min_orders).select(
        "item_id", standard_days
    )


def compute_lead_time_quantiles(history: DataFrame) -> DataFrame:
    """Return lead-day quantiles per supplier, per order month and overall.

    Lead times are whole days, so a histogram is as compact and mergeable as a quantile sketch, and has no rank error.
    """
    group_keys = {
        "supplier": col("supl_id"),
        "month": date_format("ord_date", "yyyyMM"),
        "all": lit(None),
    }
    scopes = [
        struct(lit(name).alias("scope"), key.alias("group_key"))
        for name, key in group_keys.items()
    ]
    histogram = (
        history.filter(col("lead_days").isNotNull())
        .select(inline(array(*scopes)), "lead_days")
        .groupBy("scope", "group_key", "lead_days")
        .agg(count("*").alias("rows"))
    )
    return compute_lead_day_percentiles(
        histogram,
        ["scope", "group_key"],
        "rows",
        [50, 90, 99],
        F.sum("rows").alias("order_items"),
    )


def compute_survival_curve(history: DataFrame, settings: Settings) -> DataFrame:
    """Return each supplier's Kaplan-Meier probability that an order is still undelivered, by days elapsed.

    Undelivered orders are right-censored at the last full day of observation.
    """
    as_of_day = settings.as_of_day
    lead_days = col("lead_days")
    observed = history.filter(
        col("supl_id").isNotNull()
        & (col("ord_date") < as_of_day)
        & (zero_if_null(lead_days) >= 0)
    )
    is_delivered = col("first_date") < as_of_day
    duration = when(is_delivered, lead_days).otherwise(
        datediff(lit(as_of_day), "ord_date") - 1
    )
    duration_counts = observed.groupBy("supl_id", duration.alias("duration")).agg(
        count("*").alias("ending"), count_if(is_delivered).alias("delivered")
    )
    supplier_window = Window.partitionBy("supl_id")
    event_table = duration_counts.select(
        "supl_id",
        col("duration").alias("lead_days"),
        F.sum("ending")
        .over(supplier_window.orderBy(desc("duration")))
        .alias("at_risk"),
        "delivered",
    ).filter(col("delivered") > 0)
    conditional_survival = (col("at_risk") - col("delivered")) / col("at_risk")
    return event_table.withColumn(
        "still_waiting",
        product(conditional_survival).over(supplier_window.orderBy("lead_days")),
    )
