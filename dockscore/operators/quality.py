"""Quality scoring. ``by`` lists additional grouping columns, used to score several runs at once.

A lot is counted once per receipt row, and is excluded until some of it has passed inspection. Use the lot history
for a view that counts every lot once, including failed lots.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, count_if, when

from dockscore.functions.numbers import rounded_ratio
from dockscore.functions.scores import (
    PASS_RATE_TYPE,
    quality_score,
    stored_quality_score,
)
from dockscore.operators.joins import join_lookup
from dockscore.operators.selection import (
    LOT_KEY,
    ITEM_SUPPLIER_KEY,
    extract_lot_label,
    parse_and_filter_dates,
    is_dock_receipt,
    is_inspection_move,
    is_pass_move,
    has_lot_key,
)
from dockscore.operators.standards import with_standard
from dockscore.operators.windows import RUNS
from dockscore.settings import Settings

# Log columns required to compute the score.
LOG_COLUMNS = [
    "tran_date",
    "tran_type",
    "item_id",
    "qty",
    "loc_id",
    "xvar_to_loc",
    "lot_comment",
    "xvar_supl_id",
]
MOVE_COUNT_COLUMNS = ["inspection_moves", "pass_moves"]
MOVE_SUM_COLUMNS = ["inspected_qty", "passed_qty"]


def lot_receipts(
    log: DataFrame, settings: Settings, by: Sequence[str] = ()
) -> DataFrame:
    """Count dock receipt rows per lot and supplier, using the entire comment as the lot label."""
    receipts = parse_and_filter_dates(
        log.filter(is_dock_receipt(settings) & has_lot_key(settings)), "tran_date"
    )
    keys = [
        *by,
        "item_id",
        col("lot_comment").alias("lot_label"),
        col("xvar_supl_id").alias("supl_id"),
    ]
    return receipts.groupBy(*keys).agg(count("*").alias("receipt_rows"))


def lot_moves(log: DataFrame, settings: Settings, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate inspection and pass moves per lot. Only inspection moves may have a remark after the label."""
    is_inspected = is_inspection_move(settings)
    is_passed = is_pass_move(settings)
    label = when(is_inspected, extract_lot_label(settings)).otherwise(
        col("lot_comment")
    )
    moves = parse_and_filter_dates(
        log.filter((is_inspected | is_passed) & has_lot_key(settings)), "tran_date"
    )
    return moves.groupBy(*by, "item_id", label.alias("lot_label")).agg(
        count_if(is_inspected).alias("inspection_moves"),
        F.sum(when(is_inspected, col("qty"))).alias("inspected_qty"),
        count_if(is_passed).alias("pass_moves"),
        F.sum(when(is_passed, col("qty"))).alias("passed_qty"),
    )


def get_inspected_lots(
    receipts: DataFrame, moves: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return received lots with both inspection and pass moves. A lot's full totals repeat for each of its suppliers."""
    eligible_moves = moves.filter(
        (col("inspection_moves") > 0) & (col("pass_moves") > 0)
    )
    return join_lookup(
        receipts, eligible_moves.drop(*MOVE_COUNT_COLUMNS), [*by, *LOT_KEY]
    )


def get_inspected_lots_by_run(receipts: DataFrame, moves: DataFrame) -> DataFrame:
    """Return the inspected lots for many runs at once, from receipts and moves grouped by their ``runs`` bitmask.

    A lot has one partial sum per bitmask, valid in the runs that include the receipt, that partial sum and both
    move types. The number of bitmasks depends only on the run windows.
    """
    lot_window = Window.partitionBy(*LOT_KEY)
    inspected_mask, passed_mask = (
        bit_or(when(col(name) > 0, col(RUNS))).over(lot_window)
        for name in MOVE_COUNT_COLUMNS
    )
    masked_moves = moves.withColumn(
        "judged_runs", col(RUNS).bitwiseAND(inspected_mask).bitwiseAND(passed_mask)
    )
    partial_sums = join_lookup(
        receipts,
        masked_moves.filter(col("judged_runs") != 0).drop(RUNS, *MOVE_COUNT_COLUMNS),
        LOT_KEY,
    )
    return partial_sums.withColumn(RUNS, col(RUNS).bitwiseAND(col("judged_runs"))).drop(
        "judged_runs"
    )


def pass_rates(lots: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute passed / inspected quantity per item and supplier, to three decimals; null where undefined."""
    totals = lots.groupBy(*by, *ITEM_SUPPLIER_KEY).agg(
        *[
            F.sum(col(name) * col("receipt_rows")).alias(name)
            for name in MOVE_SUM_COLUMNS
        ]
    )
    return totals.withColumn(
        "pass_rate",
        rounded_ratio(col("passed_qty"), col("inspected_qty"), PASS_RATE_TYPE),
    )


def quality_scores(rates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``standard_sum``, the report's ``pass_rate_score`` and the scorecards' ``stored_score`` to the rates."""
    rate = col("pass_rate")
    standard_sum = col("standard_sum")
    return with_standard(rates, "pass_rate", by).withColumns(
        {
            "pass_rate_score": quality_score(rate, standard_sum),
            "stored_score": stored_quality_score(rate, standard_sum),
        }
    )
