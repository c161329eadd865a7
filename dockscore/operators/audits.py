"""Data quality checks for records that the reports silently drop and for unreliable scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from dockscore.functions.dates import parse_business_date
from dockscore.functions.scores import MAX_SCORE, round_score
from dockscore.operators.joins import join_lookup, union_by_name
from dockscore.operators.scorecard import SCORE_COLUMNS, compare_cards
from dockscore.operators.selection import (
    LOT_KEY,
    ORDER_ITEM_KEY,
    ITEM_SUPPLIER_KEY,
    deduplicate_entries,
    is_placed,
    is_receipt,
    is_regular_order,
)
from dockscore.settings import Settings

FINDINGS = (
    "price_missing",
    "price_standard_unusable",
    "lead_undefined",
    "lead_out_of_range",
    "rate_undefined",
    "rate_out_of_range",
    "rate_standard_above_one",
    "rate_zero_divide",
)


def find_coverage_gaps(
    order_totals: DataFrame,
    order_tallies: DataFrame,
    lot_receipts: DataFrame,
    lot_moves: DataFrame,
) -> DataFrame:
    """Return the pairs with only one or two of the three scores, and the stage at which each missing score was dropped."""
    is_inspected = col("inspection_moves") > 0
    stage_flags = union_by_name(
        order_totals.select(*ITEM_SUPPLIER_KEY, lit(True).alias("priced")),
        order_tallies.select(
            *ITEM_SUPPLIER_KEY,
            lit(True).alias("delivered"),
            (col("return_rows") == 0).alias("timed"),
        ),
        join_lookup(lot_receipts, lot_moves, LOT_KEY, "left").select(
            *ITEM_SUPPLIER_KEY,
            lit(True).alias("docked"),
            is_inspected.alias("inspected"),
            (is_inspected & (col("pass_moves") > 0)).alias("rated"),
        ),
    )
    stages = [name for name in stage_flags.columns if name not in ITEM_SUPPLIER_KEY]
    coverage = stage_flags.groupBy(*ITEM_SUPPLIER_KEY).agg(
        *[(count_if(stage) > 0).alias(stage) for stage in stages]
    )
    has_price = col("priced")
    has_lead = col("timed")
    has_quality = col("rated")
    lead_gap = (
        when(~has_price, "no_order")
        .when(col("delivered"), "returned")
        .otherwise("not_received")
    )
    quality_gap = (
        when(~col("docked"), "no_receipt")
        .when(~col("inspected"), "not_inspected")
        .otherwise("nothing_passed")
    )
    return coverage.filter(
        col("supl_id").isNotNull()
        & (has_price | has_lead | has_quality)
        & ~(has_price & has_lead & has_quality)
    ).select(
        *ITEM_SUPPLIER_KEY,
        when(~has_price, "no_order").alias("price_gap"),
        when(~has_lead, lead_gap).alias("lead_gap"),
        when(~has_quality, quality_gap).alias("quality_gap"),
    )


def audit_scores(
    price_scores: DataFrame, lead_scores: DataFrame, quality_scores: DataFrame
) -> DataFrame:
    """Return one row per pair and finding for scores that are undefined or based on an invalid value."""
    lead_score = col("lead_time_score")
    pass_rate = col("pass_rate")
    standard_sum = col("standard_sum")
    return union_by_name(
        _explode_findings(
            price_scores,
            _build_finding("price_missing", col("price").isNull()),
            _build_finding(
                "price_standard_unusable", standard_sum.isNull() | (standard_sum == 0)
            ),
        ),
        _explode_findings(
            lead_scores,
            _build_finding("lead_undefined", lead_score.isNull()),
            _build_finding(
                "lead_out_of_range",
                ~round_score(lead_score).between(0, MAX_SCORE),
                lead_score,
            ),
        ),
        _explode_findings(
            quality_scores,
            _build_finding(
                "rate_undefined", pass_rate.isNull() | standard_sum.isNull()
            ),
            _build_finding("rate_out_of_range", ~pass_rate.between(0, 1), pass_rate),
            _build_finding(
                "rate_standard_above_one",
                standard_sum > 3,
                standard_sum.cast("double") / 3,
            ),
            _build_finding("rate_zero_divide", col("pass_rate_score").isNull()),
        ),
    )


def _build_finding(
    name: str, condition: Column, observed: Column | None = None
) -> Column:
    return when(
        condition,
        struct(
            lit(name).alias("finding"), lit(observed).cast("double").alias("observed")
        ),
    )


def _explode_findings(scores: DataFrame, *findings: Column) -> DataFrame:
    return scores.select(*ITEM_SUPPLIER_KEY, inline(array(*findings))).filter(
        col("finding").isNotNull()
    )


def find_unscored_receipts(
    transaction_log: DataFrame,
    headers: DataFrame,
    order_lines: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return undated receipts and recent ones with no match in ``order_lines``, each with its first failed check."""
    tran_date = parse_business_date("tran_date")
    receipts = transaction_log.filter(
        is_receipt(settings) & coalesce(tran_date >= settings.first_day, lit(True))
    ).select(
        "entry_id",
        col("xvar_po_id").alias("poh_id"),
        "item_id",
        "qty",
        tran_date.isNull().alias("undated"),
    )
    line_counts = order_lines.groupBy(*ORDER_ITEM_KEY).agg(count("*").alias("lines"))
    unscored_receipts = join_lookup(
        receipts, line_counts, ORDER_ITEM_KEY, "left"
    ).filter(col("undated") | col("lines").isNull())

    placed = is_placed(settings)
    header_counts = headers.groupBy("poh_id").agg(
        count_if(placed).alias("placed"),
        count_if(
            placed & (parse_business_date("ord_date") >= settings.first_day)
        ).alias("recent"),
    )
    reason = (
        when(col("undated"), "bad_date")
        .when(col("poh_id").isNull(), "no_order_id")
        .when(col("placed").isNull(), "unknown_order")
        .when(~is_regular_order(settings), "other_order_kind")
        .when(col("placed") == 0, "order_status")
        .when(col("recent") == 0, "order_date")
        .otherwise("no_line")
    )
    return deduplicate_entries(
        join_lookup(unscored_receipts, header_counts, ["poh_id"], "left"),
        *ORDER_ITEM_KEY,
        "qty",
        reason.alias("reason"),
    )


def compare_scorecards(reported: DataFrame, corrected: DataFrame) -> DataFrame:
    """Return the pairs that differ between two scorecards, with both totals and reported minus corrected per score."""
    excess_cols = [
        (col(f"old.{score}") - col(f"new.{score}")).alias(f"{score}_excess")
        for score in SCORE_COLUMNS
    ]
    total_cols = col("old.total_score").alias("reported_total"), col(
        "new.total_score"
    ).alias("corrected_total")
    mismatches = compare_cards(reported, corrected).filter(
        col("merge_action") != "unchanged"
    )
    return mismatches.select(*ITEM_SUPPLIER_KEY, *total_cols, *excess_cols)
