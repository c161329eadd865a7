"""Incoming inspection workload metrics: receiving volume, backlog and turnaround time."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    least,
    lit,
    sequence,
    unix_micros,
    when,
    xxhash64,
)

from dockscore.functions.dates import MICROS_PER_HOUR, utc_day, week_start
from dockscore.functions.numbers import zero_if_null, sum_where
from dockscore.operators.joins import join_lookup
from dockscore.operators.lots import INSPECTED, PASSED, RECEIVED, extract_lot_steps
from dockscore.operators.quantiles import compute_order_statistics
from dockscore.operators.selection import (
    LOT_KEY,
    extract_lot_label,
    parse_and_filter_dates,
    deduplicate_entries,
    is_receipt,
    has_lot_key,
)
from dockscore.operators.windows import ScoreWindow
from dockscore.settings import Settings
from dockscore.sources.scratch import materialize

# 2^14 registers give a standard error below 1%.
_SKETCH_BITS = 14


def compute_daily_backlog(log: DataFrame, settings: Settings) -> DataFrame:
    """Compute inspection inflow, outflow and running backlog per item, for each day with a stock move."""
    qty = col("qty")
    is_inbound = col("xvar_to_loc") == settings.inspection_location
    is_outbound = col("loc_id") == settings.inspection_location
    has_item_and_qty = col("item_id").isNotNull() & qty.isNotNull()
    moves = parse_and_filter_dates(
        log.filter(
            (col("tran_type") == settings.move_type)
            & has_item_and_qty
            & (is_inbound | is_outbound)
        ),
        "tran_date",
    )
    daily_totals = (
        deduplicate_entries(
            moves,
            "item_id",
            "tran_date",
            qty,
            is_inbound.alias("inward"),
            is_outbound.alias("outward"),
        )
        .groupBy("item_id", col("tran_date").alias("stock_date"))
        .agg(
            sum_where(col("inward"), qty).alias("qty_in"),
            sum_where(col("outward"), qty).alias("qty_out"),
        )
    )
    item_window = Window.partitionBy("item_id").orderBy("stock_date")
    return daily_totals.withColumns(
        {
            "backlog_qty": F.sum(col("qty_in") - col("qty_out")).over(item_window),
            "days_held": datediff(lead("stock_date").over(item_window), "stock_date"),
        }
    )


def build_lot_timelines(log: DataFrame, settings: Settings) -> DataFrame:
    """Return each lot's successive ``arrived``, ``entered`` (inspection) and ``judged`` times in epoch microseconds.

    For nearly all lots, the earliest entries of the three stages are already in that order, so one aggregation
    is enough. Only out-of-order lots are joined back to their entries to find the first one at or after the
    previous stage.
    """
    posted_micros = unix_micros("posted_at")
    step = col("step")
    steps = extract_lot_steps(log, settings).filter(col("qty") > 0)
    stage_filters = {
        "arrived": step == RECEIVED,
        "entered": step == INSPECTED,
        "judged": step >= PASSED,
    }
    earliest_times = steps.groupBy(*LOT_KEY).agg(
        *[
            F.min(when(condition, posted_micros)).alias(name)
            for name, condition in stage_filters.items()
        ]
    )
    lots = materialize(earliest_times.filter(col("arrived").isNotNull()))

    arrived_at, entered_at, judged_at = map(col, stage_filters)
    is_out_of_order = coalesce(
        (entered_at < arrived_at) | (judged_at < entered_at), lit(False)
    )
    corrected_lots = lots.filter(is_out_of_order).select(*LOT_KEY, "arrived")
    for prev_stage, stage in (("arrived", "entered"), ("entered", "judged")):
        later_steps = join_lookup(
            steps.filter(stage_filters[stage]), corrected_lots, LOT_KEY
        ).filter(posted_micros >= col(prev_stage))
        corrected_lots = materialize(
            corrected_lots.join(
                later_steps.groupBy(*LOT_KEY).agg(F.min(posted_micros).alias(stage)),
                LOT_KEY,
                "left",
            )
        )
    return (
        lots.filter(~is_out_of_order)
        .withColumn("judged", when(entered_at.isNotNull(), judged_at))
        .unionByName(corrected_lots)
    )


def build_weekly_funnel(timelines: DataFrame) -> DataFrame:
    """Compute lot counts per stage and exact percentiles of the hours since arrival, by arrival week."""
    stages = ["arrived", "entered", "judged"]
    wait_times = timelines.select(
        week_start(utc_day(col("arrived"))).alias("week_start"),
        *[(col(stage) - col("arrived")).alias(stage) for stage in stages],
    ).unpivot("week_start", stages, "stage", "wait")
    rank_exprs = {
        f"{bound}_{percentile}": expr(
            f"((size - 1) * {percentile} + {rounding_offset}) div 100 + 1"
        )
        for percentile in (50, 90)
        for bound, rounding_offset in (("below", 0), ("above", 99))
    }
    statistics = compute_order_statistics(
        wait_times.filter(col("wait").isNotNull()),
        ["week_start", "stage"],
        "wait",
        rank_exprs,
    )

    def interpolate_hours(percentile: int) -> Column:
        lower = col(f"below_{percentile}")
        upper = col(f"above_{percentile}")
        return (
            lower + (upper - lower) * ((col("size") - 1) * percentile % 100 / 100)
        ) / MICROS_PER_HOUR

    def get_stage_value(stage: str, value: Column) -> Column:
        return F.max(when(col("stage") == stage, value))

    return statistics.groupBy("week_start").agg(
        *[
            zero_if_null(get_stage_value(stage, col("size"))).alias(f"{stage}_lots")
            for stage in stages
        ],
        get_stage_value("entered", interpolate_hours(50)).alias(
            "median_hours_to_enter"
        ),
        get_stage_value("judged", interpolate_hours(50)).alias(
            "median_hours_to_verdict"
        ),
        get_stage_value("judged", interpolate_hours(90)).alias("p90_hours_to_verdict"),
    )


def estimate_receiving_activity(
    log: DataFrame, settings: Settings, first_day: date, last_day: date
) -> DataFrame:
    """Estimate the number of distinct suppliers, items and lots received in the lookback window before each day.

    The log is aggregated into three HyperLogLog sketches per day, and only the sketches are merged for each window.
    """
    score_window = ScoreWindow(
        first_day - timedelta(days=settings.lookback_days), dated_before=last_day
    )
    receipts = parse_and_filter_dates(
        log.filter(
            is_receipt(settings) & (col("qty") > 0) & score_window.holds_entry()
        ),
        "tran_date",
    )
    # Hash the keys first because sketches ignore empty strings.
    hashed_keys = {
        "supplier_count": when(
            col("xvar_supl_id").isNotNull(), xxhash64("xvar_supl_id")
        ),
        "item_count": when(col("item_id").isNotNull(), xxhash64("item_id")),
        "lot_count": when(
            has_lot_key(settings), xxhash64("item_id", extract_lot_label(settings))
        ),
    }
    daily_sketches = receipts.groupBy("tran_date").agg(
        *[
            hll_sketch_agg(key, _SKETCH_BITS).alias(name)
            for name, key in hashed_keys.items()
        ]
    )
    as_of_dates = sequence(
        greatest(date_add("tran_date", 1), lit(first_day)),
        least(date_add("tran_date", settings.lookback_days), lit(last_day)),
    )
    return (
        daily_sketches.withColumn("as_of", explode(as_of_dates))
        .groupBy("as_of")
        .agg(
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in hashed_keys
            ]
        )
    )
