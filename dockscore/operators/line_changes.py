"""Apply a change data capture (CDC) feed with late and duplicate events to order lines.

A versioned line stores the id of the last change applied to it. A deleted line is kept as a tombstone, so that
an older, late-arriving update cannot restore it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from dockscore.operators.ordering import get_max_row_per_key
from dockscore.operators.selection import LINE_KEY
from dockscore.sources.schemas import PO_LINES

DELETE_OP = "D"


def with_initial_version(lines: DataFrame) -> DataFrame:
    """Initialize the version columns for lines that have had no changes applied."""
    return lines.withColumns(
        {"last_change_id": lit(None).cast("long"), "is_deleted": lit(False)}
    )


def get_newer_versions(changes: DataFrame, stored_lines: DataFrame) -> DataFrame:
    """Return the version from each line's latest change, unless ``stored_lines`` has the same or a newer one."""
    value_columns = [name for name in PO_LINES.names if name not in LINE_KEY]
    latest_changes = get_max_row_per_key(
        changes, LINE_KEY, ["change_id", "change_op", *value_columns]
    )
    applied_versions = stored_lines.select(*LINE_KEY, "last_change_id").filter(
        col("last_change_id").isNotNull()
    )
    is_newer = col("last_change_id").isNull() | (
        col("change_id") > col("last_change_id")
    )
    return (
        latest_changes.join(applied_versions, LINE_KEY, "left")
        .filter(is_newer)
        .select(
            *PO_LINES.names,
            col("change_id").alias("last_change_id"),
            (col("change_op") == DELETE_OP).alias("is_deleted"),
        )
    )


def exclude_deleted_lines(stored_lines: DataFrame) -> DataFrame:
    return stored_lines.filter(~col("is_deleted")).drop("is_deleted")
