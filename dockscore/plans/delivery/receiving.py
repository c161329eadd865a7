"""Audit and reconciliation jobs for order and receipt postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockscore.operators import receipts
from dockscore.settings import DEFAULTS, Settings
from dockscore.sources.tables import Source, open_tables


def receipt_reconciliation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find order items whose recorded received quantity does not match the log."""
    tables = open_tables(spark, source, settings)
    return receipts.reconcile_receipts(
        tables.headers, tables.lines, tables.log, settings
    )


def po_revision_audit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find order items that the reports count under multiple revisions."""
    tables = open_tables(spark, source, settings)
    return receipts.find_revision_overlaps(tables.headers, tables.lines, settings)


def receipt_line_allocation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Allocate receipts, which have no line reference, to their order's lines sequentially and report any excess."""
    tables = open_tables(spark, source, settings)
    return receipts.allocate_to_lines(
        tables.headers, tables.lines, tables.log, settings
    )


def double_posted_receipts(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    within_seconds: int = receipts.DUPLICATE_POSTING_SECONDS,
) -> DataFrame:
    """Find likely duplicate receipt postings, each of which inflates a lead-time score."""
    return receipts.find_duplicate_postings(
        open_tables(spark, source, settings).log, settings, within_seconds
    )


def frequent_receipt_sources(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    one_in: int = 1000,
) -> DataFrame:
    """Find the most frequent supplier-item pairs (heavy hitters) among receipts."""
    return receipts.find_frequent_pairs(
        open_tables(spark, source, settings).log, settings, one_in
    )
