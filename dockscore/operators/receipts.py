"""Reconcile receipts against order lines and detect duplicate postings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import DecimalType

from dockscore.functions.dates import MICROS_PER_SECOND, time_slot
from dockscore.functions.numbers import QUANTITY_TYPE, QUANTITY_SUM_TYPE, zero_if_null
from dockscore.operators.joins import join_lookup, semi_join, union_by_name
from dockscore.operators.ordering import (
    running_max,
    running_sum,
    with_running_aggregates,
)
from dockscore.operators.selection import (
    ORDER_ITEM_KEY,
    REVISION_KEY,
    parse_and_filter_dates,
    deduplicate_entries,
    filter_eligible_headers,
    filter_eligible_lines,
    is_inventory_line,
    is_receipt,
    filter_current_revisions,
    get_order_receipts,
)
from dockscore.settings import Settings
from dockscore.sources.scratch import materialize

# Maximum gap between matching receipts for the later one to count as a duplicate posting.
DUPLICATE_POSTING_SECONDS = 600


def reconcile_receipts(
    headers: DataFrame, lines: DataFrame, log: DataFrame, settings: Settings
) -> DataFrame:
    """Return order-items whose booked received quantity differs from the sum of their logged receipts."""
    booked_lines = filter_current_revisions(
        lines.filter(is_inventory_line(settings) & col("item_id").isNotNull()), headers
    )
    quantities = union_by_name(
        booked_lines.select(*ORDER_ITEM_KEY, zero_if_null("received").alias("booked")),
        deduplicate_entries(
            get_order_receipts(log, settings),
            *ORDER_ITEM_KEY,
            zero_if_null("qty").alias("logged"),
        ),
    )
    totals = quantities.groupBy(*ORDER_ITEM_KEY).agg(
        F.sum("booked").alias("booked_qty"), F.sum("logged").alias("logged_qty")
    )
    finding = (
        when(col("logged_qty").isNull(), "not_logged")
        .when(col("booked_qty").isNull(), "not_ordered")
        .otherwise("quantity_differs")
    )
    difference = (zero_if_null("booked_qty") - zero_if_null("logged_qty")).cast(
        DecimalType(29, 5)
    )
    return totals.withColumns({"difference": difference, "finding": finding}).filter(
        col("difference") != 0
    )


def find_revision_overlaps(
    headers: DataFrame, lines: DataFrame, settings: Settings
) -> DataFrame:
    """Find order-items that appear in multiple placed revisions and measure the resulting overcount in reports."""
    eligible_headers = filter_eligible_headers(headers, settings)
    revised_headers = semi_join(
        eligible_headers,
        eligible_headers.groupBy("poh_id")
        .count()
        .filter(col("count") > 1)
        .select("poh_id"),
    )
    revisions = (
        join_lookup(
            filter_eligible_lines(lines, settings),
            materialize(revised_headers.select(*REVISION_KEY, "ord_date", "supl_id")),
            REVISION_KEY,
        )
        .groupBy(*ORDER_ITEM_KEY, "poh_rev", "ord_date", "supl_id")
        .agg(F.sum(zero_if_null("ordered")).alias("qty"), F.max("price").alias("price"))
    )
    revision = struct("poh_rev", "qty", "price")
    with_previous = with_running_aggregates(
        revisions, ORDER_ITEM_KEY, ["poh_rev"], before=running_max(revision)
    )

    def count_changes(column: str) -> Column:
        return count_if(
            col("before").isNotNull() & ~col(column).eqNullSafe(col(f"before.{column}"))
        )

    revision_stats = with_previous.groupBy(*ORDER_ITEM_KEY).agg(
        count("*").alias("revisions"),
        F.max("poh_rev").alias("latest_rev"),
        F.sum("qty").alias("counted_qty"),
        max_by("qty", "poh_rev").cast(QUANTITY_SUM_TYPE).alias("latest_qty"),
        count_distinct(struct("ord_date", "supl_id")).alias("receipt_copies"),
        count_changes("qty").alias("quantity_changes"),
        count_changes("price").alias("price_changes"),
    )
    return revision_stats.filter(col("revisions") > 1)


def allocate_to_lines(
    headers: DataFrame, lines: DataFrame, log: DataFrame, settings: Settings
) -> DataFrame:
    """Allocate each order-item's receipts to its lines in FIFO order; any excess gets a null ``pod_id``.

    Lines and receipts are each mapped to consecutive intervals of cumulative quantity. Every overlap ends where
    a line or receipt ends, so scanning the endpoints in descending order and checking the nearest interval of
    the other type finds each overlap exactly once, without a range join.
    """
    current_lines = filter_current_revisions(
        filter_eligible_lines(lines, settings).filter(col("ordered") > 0), headers
    )
    receipts = parse_and_filter_dates(
        get_order_receipts(log, settings).filter(col("qty") > 0), "tran_date"
    )
    intervals = _with_cumulative_ranges(
        current_lines.select(*ORDER_ITEM_KEY, "pod_id", col("ordered").alias("qty")),
        deduplicate_entries(receipts, *ORDER_ITEM_KEY, "tran_date", "qty"),
    )

    is_line = col("pod_id").isNotNull()
    start = col("start")
    end = col("end")
    interval = struct((-end).alias("nearness"), "start", "entry_id", "pod_id")
    matched = with_running_aggregates(
        intervals,
        ORDER_ITEM_KEY,
        [end.desc(), "pod_id"],
        line=running_max(when(is_line, interval)),
        receipt=running_max(when(~is_line, interval)),
    ).withColumn("other", when(is_line, col("receipt")).otherwise(col("line")))

    def build_allocation(pod_id: Column, quantity: Column) -> Column:
        return struct(
            pod_id.cast("long").alias("pod_id"), quantity.alias("allocated_qty")
        )

    overlap = when(col("other").isNotNull(), end - greatest(start, "other.start"))
    excess = when(~is_line, end - greatest(start, "ordered_before"))
    allocations = matched.select(
        coalesce("entry_id", "other.entry_id").alias("entry_id"),
        *ORDER_ITEM_KEY,
        inline(
            array(
                build_allocation(coalesce("pod_id", "other.pod_id"), overlap),
                build_allocation(lit(None), excess),
            )
        ),
    )
    allocated_qty = col("allocated_qty")
    return allocations.filter(allocated_qty > 0).select(
        "entry_id", "pod_id", *ORDER_ITEM_KEY, allocated_qty.cast(QUANTITY_TYPE)
    )


def _with_cumulative_ranges(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Union lines and receipts, adding the cumulative quantity bounds ``start`` and ``end``.

    Lines sort first, so a receipt's ``ordered_before`` is the total ordered quantity.
    """
    is_line = col("pod_id").isNotNull()
    running_totals = with_running_aggregates(
        union_by_name(lines, receipts),
        ORDER_ITEM_KEY,
        ["tran_date", "entry_id", "pod_id"],
        ordered_before=running_sum(when(is_line, col("qty"))),
        received_before=running_sum(when(~is_line, col("qty"))),
    )
    start = when(is_line, col("ordered_before")).otherwise(col("received_before"))
    return running_totals.select(
        *ORDER_ITEM_KEY,
        "pod_id",
        "entry_id",
        "ordered_before",
        start.alias("start"),
        (start + col("qty")).alias("end"),
    )


def find_duplicate_postings(
    log: DataFrame, settings: Settings, within_seconds: int
) -> DataFrame:
    """Find receipts posted at most ``within_seconds`` after one with the same order, item, quantity and comment."""
    duplicate_key = [*ORDER_ITEM_KEY, "qty", "lot_comment"]
    receipts = get_order_receipts(log, settings).filter(col("qty") > 0)
    entries = deduplicate_entries(
        receipts, *duplicate_key, unix_micros("posted_at").alias("micros")
    )
    sort_cols = ["micros", "entry_id"]
    gap_micros = col("micros") - col("previous.micros")
    return (
        with_running_aggregates(
            entries, duplicate_key, sort_cols, previous=running_max(struct(*sort_cols))
        )
        .filter(gap_micros <= within_seconds * MICROS_PER_SECOND)
        .select(
            "entry_id",
            col("previous.entry_id").alias("previous_entry_id"),
            time_slot(gap_micros, MICROS_PER_SECOND).alias("gap_seconds"),
            *ORDER_ITEM_KEY,
            "qty",
        )
    )


def find_frequent_pairs(
    log: DataFrame, settings: Settings, support_denominator: int
) -> DataFrame:
    """Find supplier-item pairs that account for at least ``1 / support_denominator`` of the receipt rows.

    Counts are partially aggregated before the shuffle, and the total reuses that shuffle, so exact counts need
    only one pass, just as an approximate sketch would.
    """
    has_keys = col("xvar_supl_id").isNotNull() & col("item_id").isNotNull()
    counts = (
        log.filter(is_receipt(settings) & (col("qty") > 0) & has_keys)
        .groupBy(col("xvar_supl_id").alias("supl_id"), "item_id")
        .agg(count("*").alias("receipts"))
    )
    with_total = counts.withColumn(
        "total_receipts", counts.select(F.sum("receipts")).scalar()
    )
    return with_total.filter(
        col("receipts") * support_denominator >= col("total_receipts")
    )
