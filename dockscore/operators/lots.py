"""The inspection history of every received lot, and the quality metrics derived from it."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    greatest,
    lead,
    least,
    lit,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import DecimalType

from dockscore.functions.dates import week_start
from dockscore.functions.numbers import rounded_ratio, sum_where
from dockscore.functions.scores import PASS_RATE_TYPE
from dockscore.operators.ordering import running_sum, with_running_aggregates
from dockscore.operators.selection import (
    LOT_KEY,
    ITEM_SUPPLIER_KEY,
    extract_lot_label,
    parse_and_filter_dates,
    deduplicate_entries,
    is_dock_receipt,
    is_inspection_move,
    is_pass_move,
    is_reject_move,
    has_lot_key,
)
from dockscore.settings import Settings

RECEIVED, INSPECTED, PASSED, REJECTED = range(4)


def extract_lot_steps(log: DataFrame, settings: Settings) -> DataFrame:
    """Select lot receipt, inspection, pass and reject rows from the log, adding ``step`` and ``lot_label``."""
    is_received = is_dock_receipt(settings) & (col("qty") > 0)
    is_inspected = is_inspection_move(settings)
    is_passed = is_pass_move(settings)
    is_rejected = is_reject_move(settings)
    step = (
        when(is_received, RECEIVED)
        .when(is_inspected, INSPECTED)
        .when(is_passed, PASSED)
        .otherwise(REJECTED)
    )
    steps = log.filter(
        has_lot_key(settings)
        & col("qty").isNotNull()
        & (is_received | is_inspected | is_passed | is_rejected)
    )
    return steps.withColumns({"step": step, "lot_label": extract_lot_label(settings)})


def build_lot_history(log: DataFrame, settings: Settings) -> DataFrame:
    """Build one row per received lot from deduplicated log entries. ``supl_id`` is null for multi-supplier lots."""
    step = col("step")
    qty = col("qty")
    supplier = col("xvar_supl_id")
    entries = deduplicate_entries(
        parse_and_filter_dates(extract_lot_steps(log, settings), "tran_date"),
        *LOT_KEY,
        step,
        qty,
        *[
            when(step == RECEIVED, col(name)).alias(name)
            for name in ("tran_date", "xvar_supl_id")
        ],
    )
    lots = entries.groupBy(*LOT_KEY).agg(
        when(F.min(supplier) == F.max(supplier), F.min(supplier)).alias("supl_id"),
        F.min("tran_date").alias("received_date"),
        sum_where(step == RECEIVED, qty).alias("received_qty"),
        sum_where(step == INSPECTED, qty).alias("inspected_qty"),
        sum_where(step == PASSED, qty).alias("passed_qty"),
        sum_where(step == REJECTED, qty).alias("rejected_qty"),
    )
    has_passes = col("passed_qty") > 0
    has_rejects = col("rejected_qty") > 0
    outcome = (
        when(has_passes & has_rejects, "mixed")
        .when(has_rejects, "failed")
        .when(has_passes, "passed")
        .when(col("inspected_qty") > 0, "waiting")
        .otherwise("uninspected")
    )
    return lots.filter(col("received_date").isNotNull()).withColumn("outcome", outcome)


def is_faulty() -> Column:
    """Return true for a lot with rejects, false for one that fully passed, and null if it has no inspection result."""
    return when(col("outcome").isin("mixed", "failed"), True).when(
        col("outcome") == "passed", False
    )


def get_lots_with_outcome(history: DataFrame) -> DataFrame:
    """Select lots with a supplier and inspection result, adding ``faulty``. Over-reversed quantities are clamped to 0."""
    clamped_quantities = {
        name: greatest(name, lit(0)) for name in ("passed_qty", "rejected_qty")
    }
    flagged = history.withColumns({"faulty": is_faulty(), **clamped_quantities})
    return flagged.filter(col("supl_id").isNotNull() & col("faulty").isNotNull())


def compute_strict_pass_rates(
    history: DataFrame, reported_rates: DataFrame, start_date: date
) -> DataFrame:
    """Compare passed / (passed + rejected) per item and supplier with ``reported_rates``, which omit fully failed lots."""
    passed_qty = F.sum("passed_qty")
    rejected_qty = F.sum("rejected_qty")
    recent_lots = get_lots_with_outcome(history).filter(
        col("received_date") >= start_date
    )
    strict_rates = recent_lots.groupBy(*ITEM_SUPPLIER_KEY).agg(
        count("*").alias("lots"),
        count_if(col("outcome") == "failed").alias("failed_lots"),
        rounded_ratio(passed_qty, passed_qty + rejected_qty, PASS_RATE_TYPE).alias(
            "strict_rate"
        ),
    )
    joined = strict_rates.join(
        reported_rates.select(
            *ITEM_SUPPLIER_KEY, col("pass_rate").alias("reported_rate")
        ),
        ITEM_SUPPLIER_KEY,
        "left",
    )
    return joined.withColumn(
        "overstatement",
        (col("reported_rate") - col("strict_rate")).cast(DecimalType(11, 5)),
    )


def compute_rolling_pass_rates(
    history: DataFrame, lookback_days: int, start_date: date, end_date: date
) -> DataFrame:
    """Compute each supplier's pass rate over the lookback window before each day from ``start_date`` to ``end_date``.

    A day's lots are added when they enter the window and subtracted when they leave it. Only the running totals
    are then exploded to daily rows, which avoids duplicating each input row for every day of the lookback.
    """
    metrics = {
        "lots": lit(1),
        "passed_qty": col("passed_qty"),
        "rejected_qty": col("rejected_qty"),
    }
    sign = col("sign")
    effective_date = date_add(
        "received_date", when(sign > 0, 1).otherwise(lookback_days + 1)
    )
    deltas = (
        get_lots_with_outcome(history)
        .withColumn("sign", explode(lit([1, -1])))
        .groupBy("supl_id", effective_date.alias("day"))
        .agg(*[F.sum(sign * metric).alias(name) for name, metric in metrics.items()])
    )
    daily_window = Window.partitionBy("supl_id").orderBy("day")
    intervals = deltas.select(
        "supl_id",
        greatest("day", lit(start_date)).alias("start"),
        date_sub(
            least(lead("day").over(daily_window), lit(end_date + timedelta(days=1))), 1
        ).alias("end"),
        *[F.sum(name).over(daily_window).alias(name) for name in metrics],
    )
    return intervals.filter((col("lots") > 0) & (col("start") <= col("end"))).select(
        "supl_id",
        explode(sequence("start", "end")).alias("as_of"),
        *metrics,
        (
            col("passed_qty").cast("double") / (col("passed_qty") + col("rejected_qty"))
        ).alias("pass_rate"),
    )


def build_control_chart(
    history: DataFrame, min_baseline_lots: int, sigmas: float
) -> DataFrame:
    """Build a weekly p-chart per supplier, using all of the supplier's prior weeks as each week's baseline."""
    weekly_counts = (
        get_lots_with_outcome(history)
        .groupBy("supl_id", week_start(col("received_date")).alias("week_start"))
        .agg(count("*").alias("lots"), count_if("faulty").alias("faulty_lots"))
    )
    cumulative_window = Window.partitionBy("supl_id").orderBy("week_start")
    lots = col("lots")
    faulty_lots = col("faulty_lots")
    baseline_lots = col("baseline_lots")
    rate = col("baseline_rate")
    upper_limit = col("upper_limit")
    prior_faulty_lots = F.sum(faulty_lots).over(cumulative_window) - faulty_lots
    upper_limit_expr = least(lit(1.0), rate + sigmas * sqrt(rate * (1 - rate) / lots))
    return (
        weekly_counts.withColumn(
            "baseline_lots", F.sum(lots).over(cumulative_window) - lots
        )
        .withColumn(
            "baseline_rate",
            when(
                baseline_lots >= min_baseline_lots,
                try_divide(prior_faulty_lots, baseline_lots),
            ),
        )
        .withColumn("upper_limit", when(rate.isNotNull(), upper_limit_expr))
        .withColumn(
            "out_of_control",
            coalesce(faulty_lots / lots - upper_limit > 1e-9, lit(False)),
        )
    )


def find_faulty_streaks(history: DataFrame, min_lots: int) -> DataFrame:
    """Find streaks of at least ``min_lots`` consecutive faulty lots per supplier and item.

    Gaps and islands: the lots in a streak, and the passed lot that ends it, share the same count of prior passed lots.
    """
    faulty = col("faulty")
    sort_columns = ["received_date", "lot_label"]
    lots = get_lots_with_outcome(history).select(
        *ITEM_SUPPLIER_KEY, *sort_columns, "rejected_qty", faulty
    )
    numbered = with_running_aggregates(
        lots,
        ITEM_SUPPLIER_KEY,
        sort_columns,
        passed_before=running_sum((~faulty).cast("long")),
    )
    first_faulty_lot = F.min(when(faulty, struct(*sort_columns)))
    streaks = numbered.groupBy("supl_id", "item_id", "passed_before").agg(
        first_faulty_lot["lot_label"].alias("first_lot_label"),
        first_faulty_lot["received_date"].alias("start_date"),
        F.max(when(faulty, col("received_date"))).alias("end_date"),
        count_if(faulty).alias("lots"),
        F.sum("rejected_qty").alias("rejected_qty"),
        bool_and(faulty).alias("is_ongoing"),
    )
    return streaks.filter(col("lots") >= min_lots).drop("passed_before")


def sample_lots_for_audit(
    history: DataFrame, lots_per_supplier: int, seed: int
) -> DataFrame:
    """Sample each supplier's passed lots uniformly by taking those with the smallest seeded key hashes.

    Spark applies the row number limit within each task, so few rows per supplier are shuffled.
    """
    population = history.filter(
        col("supl_id").isNotNull() & (col("outcome") == "passed")
    )
    sampling_window = Window.partitionBy("supl_id").orderBy(
        xxhash64(lit(seed), *LOT_KEY), *LOT_KEY
    )
    sampled_lots = population.withColumn(
        "draw", row_number().over(sampling_window)
    ).filter(col("draw") <= lots_per_supplier)
    population_sizes = population.groupBy("supl_id").agg(
        count("*").alias("supplier_lots")
    )
    weight = col("supplier_lots") / least("supplier_lots", lit(lots_per_supplier))
    sample = sampled_lots.join(population_sizes, "supl_id").select(
        *LOT_KEY, "supl_id", "received_date", "supplier_lots"
    )
    return sample.withColumn("weight", weight)
