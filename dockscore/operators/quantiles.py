"""Exact medians and percentiles of groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, log1p, signum, when

from dockscore.functions.numbers import midpoint
from dockscore.operators.joins import join_lookup
from dockscore.operators.ordering import running_sum, with_running_aggregates
from dockscore.operators.skew import salted_lookup
from dockscore.sources.scratch import materialize

_MIN_RESOLUTION = 1e-6
_BUCKET_WIDTH = 1 / 256


def _band(value: Column) -> Column:
    """Map a value to an ordered log-scale bucket of 0.4% relative width; about 50,000 buckets cover all decimals."""
    number = value.cast("double")
    return floor(
        signum(number) * log1p(F.abs(number) / _MIN_RESOLUTION) / _BUCKET_WIDTH
    )


def compute_order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: Mapping[str, Column],
    coarse: bool = False,
) -> DataFrame:
    """Return the values at the given 1-based positions of each group, sorted ascending with nulls first.

    Each position is an expression over the group's ``size`` and null count, ``nulls``. The result contains both,
    the ``lowest`` and ``highest`` values, and one column per position, null if the position is out of range.

    To avoid a full sort, rows are counted per distinct value and a histogram locates the buckets containing the
    requested positions. Only the distinct values in those buckets are sorted, with large buckets split across
    tasks. This requires scratch tables. Set ``coarse`` to skip them when rounding or low cardinality guarantees
    few distinct values per 0.4% bucket.
    """
    value_counts = (
        df.groupBy(*keys, value_col)
        .agg(count("*").alias("_copies"))
        .withColumn("_band", _band(col(value_col)))
    )
    value_counts = value_counts if coarse else materialize(value_counts)
    buckets = value_counts.groupBy(*keys, "_band").agg(
        count("*").alias("_values"),
        F.sum("_copies").alias("_rows"),
        F.min(value_col).alias("_low"),
        F.max(value_col).alias("_high"),
    )
    bucket_window = Window.partitionBy(*keys).orderBy("_band")
    group_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_stats = buckets.withColumns(
        {
            "_before": F.sum("_rows").over(bucket_window) - col("_rows"),
            "size": F.sum("_rows").over(group_window),
            "nulls": F.sum(when(col("_band").isNull(), col("_rows")).otherwise(0)).over(
                group_window
            ),
            "lowest": F.min("_low").over(group_window),
            "highest": F.max("_high").over(group_window),
        }
    )
    offsets = {name: position - col("_before") for name, position in positions.items()}
    target_buckets = bucket_stats.filter(
        reduce(or_, [offset.between(1, col("_rows")) for offset in offsets.values()])
    )

    bucket_keys = [*keys, "_band"]
    frequency = col("_copies")
    preceding_rows = col("_earlier")
    if coarse:
        running_count = F.sum(frequency).over(
            Window.partitionBy(*bucket_keys).orderBy(value_col)
        )
        ranked = (
            join_lookup(value_counts, target_buckets, bucket_keys)
            .repartition(*keys)
            .withColumn("_earlier", running_count - frequency)
        )
    else:
        candidates = salted_lookup(
            value_counts,
            materialize(target_buckets),
            bucket_keys,
            "_values",
            col(value_col),
        )
        ranked = with_running_aggregates(
            candidates, bucket_keys, [value_col], _earlier=running_sum(frequency)
        )
    position_values = {
        name: when(
            offset.between(preceding_rows + 1, preceding_rows + frequency),
            col(value_col),
        )
        for name, offset in offsets.items()
    }
    return ranked.groupBy(*keys, "size", "nulls", "lowest", "highest").agg(
        *[F.max(column).alias(name) for name, column in position_values.items()]
    )


def median_positions() -> dict[str, Column]:
    """Return the two middle positions of a group, which are equal if its size is odd."""
    return {
        "lower_middle": expr("(size + 1) div 2"),
        "upper_middle": expr("size div 2 + 1"),
    }


def compute_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, coarse: bool = False
) -> DataFrame:
    """Compute ``size``, ``lowest``, ``highest`` and the exact ``median`` of a decimal column per key.

    Nulls are counted and sort first. The median is the mean of the non-null middle values.
    """
    median = midpoint(col("lower_middle"), col("upper_middle"))
    statistics = compute_order_statistics(
        df, keys, value_col, median_positions(), coarse
    )
    return statistics.select(*keys, "size", "lowest", "highest", median.alias("median"))


def compute_lead_day_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    weight_col: str,
    percentiles: Sequence[int],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute weighted percentiles of ``lead_days`` from a histogram with one row per key and ``lead_days``.

    ``p<percentile>_days`` is the smallest lead time whose cumulative weight reaches that percentage of the total.
    ``extra_aggs`` are additional aggregates over the histogram. The date range bounds the window partition size.
    """
    running_window = Window.partitionBy(*keys).orderBy("lead_days")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = histogram.withColumns(
        {
            "_held": F.sum(weight_col).over(running_window),
            "_all": F.sum(weight_col).over(group_window),
        }
    )
    percentile_aggs = [
        F.min(
            when(col("_held") * 100 >= col("_all") * percentile, col("lead_days"))
        ).alias(f"p{percentile}_days")
        for percentile in percentiles
    ]
    return cumulative.groupBy(*keys).agg(*extra_aggs, *percentile_aggs)
