"""Eligibility filters for orders, lines, items and log entries."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, rtrim

from dockscore.functions.dates import parse_business_date
from dockscore.functions.numbers import line_value
from dockscore.functions.text import lot_label, product_family
from dockscore.operators.joins import join_lookup, semi_join, bloom_prefilter
from dockscore.operators.ordering import get_max_row_per_key
from dockscore.operators.ranges import build_key_range_filter
from dockscore.operators.windows import ScoreWindow
from dockscore.settings import Settings

ITEM_SUPPLIER_KEY = ["item_id", "supl_id"]
ORDER_ITEM_KEY = ["poh_id", "item_id"]
REVISION_KEY = ["poh_id", "poh_rev"]
LINE_KEY = ["poh_id", "poh_rev", "pod_id"]
LOT_KEY = ["item_id", "lot_label"]

# Large enough for well over a million item IDs.
MAX_ITEM_BROADCAST_BYTES = 64 * 2**20
_ROW_OVERHEAD_BYTES = 24


def parse_and_filter_dates(df: DataFrame, date_col: str) -> DataFrame:
    """Parse ``date_col`` as a business date and drop rows where it is null or invalid."""
    return df.withColumn(date_col, parse_business_date(date_col)).filter(
        col(date_col).isNotNull()
    )


def is_regular_order(settings: Settings) -> Column:
    """Match regular purchase orders, excluding salvage and exchange orders."""
    return reduce(
        or_, [col("poh_id").startswith(prefix) for prefix in settings.order_prefixes]
    )


def is_placed(settings: Settings) -> Column:
    """Match open and closed headers, excluding drafts and cancellations."""
    return col("po_status").isin(*settings.order_statuses)


def is_inventory_line(settings: Settings) -> Column:
    return col("d_type").isin(*settings.line_types)


def filter_eligible_headers(headers: DataFrame, settings: Settings) -> DataFrame:
    """Keep placed revisions of regular orders that have a valid order date."""
    return parse_and_filter_dates(
        headers.filter(is_placed(settings) & is_regular_order(settings)), "ord_date"
    )


def get_current_headers(headers: DataFrame) -> DataFrame:
    """Return the latest revision of each order, regardless of status."""
    return get_max_row_per_key(
        headers, ["poh_id"], ["poh_rev", "po_status", "supl_id", "ord_date"]
    )


def filter_current_revisions(df: DataFrame, headers: DataFrame) -> DataFrame:
    """Keep lines or headers that belong to their order's latest revision."""
    return semi_join(
        df, headers.groupBy("poh_id").agg(F.max("poh_rev").alias("poh_rev"))
    )


def filter_eligible_lines(lines: DataFrame, settings: Settings) -> DataFrame:
    """Keep open and closed inventory lines with a non-null item ID."""
    is_eligible = is_inventory_line(settings) & col("d_status").isin(
        *settings.line_statuses
    )
    return lines.filter(is_eligible & col("item_id").isNotNull()).select(
        *LINE_KEY, "item_id", "ordered", "received", "price"
    )


def prefilter_recent_lines(
    headers: DataFrame, lines: DataFrame, settings: Settings
) -> DataFrame:
    """Bloom-filter lines to revisions dated within the lookback window. The caller must drop false positives."""
    return bloom_prefilter(
        lines, headers.filter(ScoreWindow.recent(settings).holds_order()), REVISION_KEY
    )


def order_lines(headers: DataFrame, lines: DataFrame, settings: Settings) -> DataFrame:
    """Join eligible lines to eligible headers, adding the supplier and order date."""
    return filter_eligible_lines(lines, settings).join(
        filter_eligible_headers(headers, settings), REVISION_KEY
    )


def get_current_order_lines(
    headers: DataFrame, lines: DataFrame, settings: Settings
) -> DataFrame:
    """Return eligible lines with a positive quantity from each order's latest revision."""
    return order_lines(get_current_headers(headers), lines, settings).filter(
        col("ordered") > 0
    )


def purchases(headers: DataFrame, lines: DataFrame, settings: Settings) -> DataFrame:
    """Return current order lines that have a supplier and a positive price, with their exact ``spend``."""
    priced_lines = get_current_order_lines(headers, lines, settings).filter(
        col("supl_id").isNotNull() & (col("price") > 0)
    )
    return priced_lines.withColumn("spend", line_value(col("ordered"), col("price")))


def filter_eligible_items(items: DataFrame, settings: Settings) -> DataFrame:
    """Keep active purchased items, restricted to the configured family if one is set."""
    active_items = items.filter(
        col("item_type").isin(*settings.item_types)
        & col("item_status").isin(*settings.item_statuses)
    )
    return (
        active_items
        if settings.family is None
        else active_items.filter(col("xdesc").endswith(settings.family))
    )


def filter_by_items(df: DataFrame, items: DataFrame) -> DataFrame:
    """Keep rows for the given items. Apply after aggregation, since the semi join may shuffle by item."""
    return semi_join(df, items.select("item_id"))


def try_broadcast_item_ids(items: DataFrame) -> DataFrame | None:
    """Return item IDs with a broadcast hint, or None if they exceed the size limit or broadcasts are disabled."""
    if items.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return None
    estimated_bytes = (
        items.agg(F.sum(octet_length("item_id") + _ROW_OVERHEAD_BYTES)).first()[0] or 0
    )
    return (
        broadcast(items.select("item_id"))
        if estimated_bytes <= MAX_ITEM_BROADCAST_BYTES
        else None
    )


def with_family(df: DataFrame, items: DataFrame) -> DataFrame:
    """Add the item's product ``family``, null for unknown items."""
    return join_lookup(
        df,
        items.select("item_id", product_family(col("xdesc")).alias("family")),
        ["item_id"],
        "left",
    )


def is_receipt(settings: Settings) -> Column:
    return col("tran_type") == settings.receipt_type


def is_dock_receipt(settings: Settings) -> Column:
    return is_receipt(settings) & (col("loc_id") == settings.dock_location)


def _is_move(settings: Settings, source: str, target: str) -> Column:
    return (
        (col("tran_type") == settings.move_type)
        & (col("loc_id") == source)
        & (col("xvar_to_loc") == target)
    )


def is_inspection_move(settings: Settings) -> Column:
    return _is_move(settings, settings.dock_location, settings.inspection_location)


def is_pass_move(settings: Settings) -> Column:
    return _is_move(settings, settings.inspection_location, settings.passed_location)


def is_reject_move(settings: Settings) -> Column:
    return _is_move(settings, settings.inspection_location, settings.rejected_location)


def has_lot_key(settings: Settings) -> Column:
    """Match entries that have an item ID and a lot label rather than a free-text comment."""
    return col("item_id").isNotNull() & col("lot_comment").startswith(
        settings.lot_prefix
    )


def extract_lot_label(settings: Settings) -> Column:
    """Extract the lot label from ``lot_comment``, dropping any trailing remark."""
    label = lot_label(col("lot_comment"), settings.lot_delimiter)
    return rtrim(label) if settings.ignore_case else label


def get_order_receipts(log: DataFrame, settings: Settings) -> DataFrame:
    """Return receipts at any location with non-null item and order IDs, renaming the order ID to ``poh_id``."""
    has_keys = col("xvar_po_id").isNotNull() & col("item_id").isNotNull()
    return log.filter(is_receipt(settings) & has_keys).withColumnRenamed(
        "xvar_po_id", "poh_id"
    )


def deduplicate_entries(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``entry_id`` and the given columns, dropping redelivered rows. Deduplication starts before the shuffle."""
    return log.select("entry_id", *columns).distinct()


def get_entry_ids_in_range(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return existing entry IDs within the incoming batch's key ranges; the range filter enables file skipping."""
    return existing.filter(build_key_range_filter(incoming, "entry_id")).select(
        "entry_id"
    )
