"""Per-item standards for benchmarking suppliers, defined as the mean of the minimum, maximum and median."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from dockscore.operators.joins import join_lookup
from dockscore.operators.quantiles import compute_medians


def compute_item_standards(
    supplier_metrics: DataFrame, value_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute per-item statistics of supplier values, plus ``standard_sum``, exactly three times the standard."""
    statistics = compute_medians(
        supplier_metrics, [*group_cols, "item_id"], value_col, coarse=True
    )
    return statistics.withColumn(
        "standard_sum", col("lowest") + col("highest") + col("median")
    )


def with_standard(
    supplier_metrics: DataFrame, value_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the item's ``standard_sum`` to each item-supplier row."""
    keys = [*group_cols, "item_id"]
    return join_lookup(
        supplier_metrics,
        compute_item_standards(supplier_metrics, value_col, group_cols).select(
            *keys, "standard_sum"
        ),
        keys,
    )


def describe_standards(supplier_metrics: DataFrame, value_col: str) -> DataFrame:
    """Summarize one measure per item: the supplier count, plus the min, max, median and standard as doubles."""
    return compute_item_standards(supplier_metrics, value_col).select(
        lit(value_col).alias("measure"),
        "item_id",
        col("size").alias("suppliers"),
        col("lowest").cast("double").alias("min_value"),
        col("highest").cast("double").alias("max_value"),
        col("median").cast("double").alias("median_value"),
        (col("standard_sum").cast("double") / 3).alias("standard_value"),
    )
