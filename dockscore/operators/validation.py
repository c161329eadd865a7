"""Data quality rules that flag source rows that would break or distort a report."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    bool_and,
    col,
    count,
    count_if,
    explode,
    inline,
    least,
    length,
    lit,
    sequence,
    struct,
    when,
)

from dockscore.functions.dates import parse_business_date
from dockscore.operators.joins import join_lookup, union_by_name
from dockscore.operators.selection import REVISION_KEY, is_inventory_line
from dockscore.operators.skew import join_sparse_lookup
from dockscore.settings import Settings
from dockscore.sources.scratch import materialize

# Maximum id lengths supported by the ERP's own reports.
MAX_ORDER_ID_LENGTH = 14
MAX_SUPPLIER_ID_LENGTH = 6
MAX_ITEM_ID_LENGTH = 20

_COPIES_PER_CHUNK = 10_000
_IDS_PER_TASK = 500_000


class ValidationResult(NamedTuple):
    """A table's rows with a ``broken_rules`` array column, and the names of all rules applied."""

    rows: DataFrame
    rules: list[str]


def _apply_rules(
    df: DataFrame, columns: list[str], **rules: Column
) -> ValidationResult:
    violations = array(
        *[when(is_violated, name).otherwise("") for name, is_violated in rules.items()]
    )
    return ValidationResult(
        df.select(*columns, array_remove(violations, "").alias("broken_rules")),
        list(rules),
    )


def check_headers(headers: DataFrame) -> ValidationResult:
    return _apply_rules(
        headers,
        headers.columns,
        bad_date=parse_business_date("ord_date").isNull(),
        no_supplier=col("supl_id").isNull(),
        long_id=(length("poh_id") > MAX_ORDER_ID_LENGTH)
        | (length("supl_id") > MAX_SUPPLIER_ID_LENGTH),
    )


def check_lines(
    lines: DataFrame, headers: DataFrame, items: DataFrame, settings: Settings
) -> ValidationResult:
    is_inventory = is_inventory_line(settings)
    ordered_qty = col("ordered")
    price = col("price")
    flagged_lines = _mark_unknown_items(lines, items, col("poh_id"))
    return _apply_rules(
        join_lookup(
            flagged_lines,
            _find_orphan_keys(lines, headers.select(*REVISION_KEY), "no_header"),
            REVISION_KEY,
            "left",
        ),
        lines.columns,
        no_header=col("no_header"),
        unknown_item=is_inventory & col("unknown_item"),
        bad_quantity=is_inventory & (ordered_qty.isNull() | (ordered_qty < 1)),
        bad_price=is_inventory & (price.isNull() | (price <= 0)),
    )


def check_log(log: DataFrame, items: DataFrame) -> ValidationResult:
    return _apply_rules(
        _mark_duplicates(
            _mark_unknown_items(log, items, col("entry_id")), _find_duplicate_ids(log)
        ),
        log.columns,
        bad_date=parse_business_date("tran_date").isNull(),
        unknown_item=col("unknown_item"),
        no_quantity=col("qty").isNull(),
        repeated=col("repeated"),
    )


def check_items(items: DataFrame) -> ValidationResult:
    return _apply_rules(
        items, items.columns, long_id=length("item_id") > MAX_ITEM_ID_LENGTH
    )


def count_violations(result: ValidationResult, table_name: str) -> DataFrame:
    """Return the violation count for each rule, including rules with no violations."""
    counts = [
        struct(
            lit(rule).alias("rule"),
            count_if(array_contains("broken_rules", rule)).alias("bad_rows"),
        )
        for rule in result.rules
    ]
    totals = result.rows.agg(
        array(*counts).alias("counts"), count("*").alias("total_rows")
    )
    return totals.select(
        lit(table_name).alias("table_name"), inline("counts"), "total_rows"
    )


def _mark_unknown_items(
    df: DataFrame, items: DataFrame, spread_by: Column
) -> DataFrame:
    return join_sparse_lookup(
        df,
        _find_orphan_keys(df, items.select("item_id"), "unknown_item"),
        "item_id",
        spread_by,
    )


def _find_orphan_keys(
    df: DataFrame, parent_keys: DataFrame, flag_col: str
) -> DataFrame:
    """Return the keys in ``df`` that are missing from ``parent_keys``.

    Only the key columns are read. There are usually few orphans, in which case Spark broadcasts them and avoids
    shuffling the full rows. ``parent_keys`` itself is never broadcast: ids compress so well that millions of
    them would be estimated as a small table, and every task would hold them all in memory.
    """
    key_cols = parent_keys.columns
    all_keys = union_by_name(
        df.select(*key_cols).distinct().withColumn(flag_col, lit(True)),
        parent_keys.withColumn(flag_col, lit(False)),
    )
    partitioned_keys = all_keys.repartition(
        _estimate_partition_count(df, parent_keys), *key_cols
    )
    return materialize(
        partitioned_keys.groupBy(*key_cols)
        .agg(bool_and(flag_col).alias(flag_col))
        .filter(flag_col)
    )


def _estimate_partition_count(*tables: DataFrame) -> int:
    """Return a partition count large enough to bound the number of ids per task."""
    row_count = sum(table.count() for table in tables)
    return max(
        tables[0].sparkSession.sparkContext.defaultParallelism,
        row_count // _IDS_PER_TASK + 1,
    )


def _find_duplicate_ids(log: DataFrame) -> DataFrame:
    """Return the entry ids that occur more than once.

    Nearly all ids are unique, so map-side aggregation would save nothing and hold every id of an input split in
    memory. The ids are repartitioned first, with a partition count based on their number. Duplicates of one id
    need only one counter.
    """
    counts = (
        log.select("entry_id")
        .repartition(_estimate_partition_count(log), "entry_id")
        .groupBy("entry_id")
        .count()
    )
    return counts.filter(col("count") > 1).select("entry_id")


def _mark_duplicates(log: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Add a ``repeated`` flag that is true for all but one copy of each entry in ``duplicate_ids``.

    The copies are identical, so they are counted and then exploded back into rows, in chunks that can be
    distributed across tasks.
    """
    flagged_log = join_lookup(
        log,
        materialize(duplicate_ids.withColumn("resent", lit(True))),
        ["entry_id"],
        "left",
    )
    chunk_start = col("chunk")
    copy_count = col("count")
    chunks = (
        flagged_log.filter(col("resent").isNotNull())
        .groupBy(*log.columns)
        .count()
        .withColumn(
            "chunk", explode(sequence(lit(1), copy_count, lit(_COPIES_PER_CHUNK)))
        )
        .repartition(
            log.sparkSession.sparkContext.defaultParallelism, "entry_id", "chunk"
        )
    )
    duplicate_rows = chunks.withColumn(
        "copy",
        explode(
            sequence(
                chunk_start, least(chunk_start + _COPIES_PER_CHUNK - 1, copy_count)
            )
        ),
    )
    unique_rows = (
        flagged_log.filter(col("resent").isNull())
        .drop("resent")
        .withColumn("repeated", lit(False))
    )
    return unique_rows.unionByName(
        duplicate_rows.select(*log.columns, (col("copy") > 1).alias("repeated"))
    )
