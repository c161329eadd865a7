"""Order-dependent operations that scale to groups of any size.

A window function processes each group in a single task. That is safe when a group has one row per day or month;
for groups that grow with the data, these operations give the same results while distributing a group across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    count,
    desc,
    greatest,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
)

from dockscore.functions.numbers import zero_if_null
from dockscore.operators.joins import join_lookup, semi_join, anti_join
from dockscore.operators.skew import get_group_limit
from dockscore.sources.scratch import materialize

_SAMPLE_ROWS_AT_LIMIT = 50
_RANGE_PARTITION_COLUMN = "_slice"


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key, comparing ``columns`` lexicographically with nulls lowest.

    Partial aggregation means each task shuffles at most one row per key.
    """
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*columns)).alias("_row"))
        .select(*keys, "_row.*")
    )


def dispatch_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    transform_small: Callable[[DataFrame], DataFrame],
    transform_large: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply one of two equivalent transforms to each group: a cheap one if small, a distributed one if large.

    Group sizes are estimated from a sample, which only selects the transform; every row is processed. The input is
    materialized once to scratch storage and reused by the sample and both transforms.
    """
    group_limit = get_group_limit(df.sparkSession)
    fraction = min(1.0, _SAMPLE_ROWS_AT_LIMIT / group_limit)
    df = materialize(df)
    skewed_keys = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .count()
        .filter(col("count") > group_limit * fraction)
    )
    if skewed_keys.isEmpty():
        return transform_small(df)
    skewed_keys = materialize(skewed_keys.select(*keys))
    return transform_small(anti_join(df, skewed_keys)).unionByName(
        transform_large(semi_join(df, skewed_keys))
    )


class RunningAggregate(NamedTuple):
    """An aggregate over ``value``, with a function that merges two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Define a sum over the preceding rows, 0 for the first row."""
    return RunningAggregate(
        value, F.sum, lambda left, right: zero_if_null(left) + zero_if_null(right)
    )


def running_max(value: Column) -> RunningAggregate:
    """Define a max over the preceding rows, null for the first. Acts as ``lag`` for a struct led by the sort key."""
    return RunningAggregate(value, F.max, greatest)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add aggregates over the rows that precede each row in its group; ``order`` must not have ties.

    Large groups are split into evenly sized range partitions. Each partition is scanned independently, starting
    from an offset aggregated over the preceding partitions.
    """

    def scan(
        input_df: DataFrame,
        partition_keys: Sequence[str],
        get_offset: Callable[[str], Column],
    ) -> DataFrame:
        preceding_window = (
            Window.partitionBy(*partition_keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        running_columns = [
            agg.merge(get_offset(name), agg.aggregate(agg.value).over(preceding_window))
            for name, agg in aggregates.items()
        ]
        return input_df.select(*df.columns, *running_columns).toDF(
            *df.columns, *aggregates
        )

    def scan_by_group(small_df: DataFrame) -> DataFrame:
        return scan(small_df, keys, lambda _: lit(None))

    def scan_by_range_partition(large_df: DataFrame) -> DataFrame:
        partitioned = materialize(
            large_df.repartitionByRange(*keys, *order).withColumn(
                _RANGE_PARTITION_COLUMN, spark_partition_id()
            )
        )
        with_offsets = join_lookup(
            partitioned,
            broadcast(_compute_partition_offsets(partitioned, keys, aggregates)),
            [_RANGE_PARTITION_COLUMN, *keys],
            "left",
        )
        return scan(
            with_offsets,
            [_RANGE_PARTITION_COLUMN, *keys],
            lambda name: col(f"_carried_{name}"),
        )

    return (
        dispatch_by_group_size(df, keys, scan_by_group, scan_by_range_partition)
        if keys
        else scan_by_range_partition(df)
    )


def _compute_partition_offsets(
    partitioned: DataFrame, keys: Sequence[str], aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """Compute starting offsets, one row per partition, since only a partition's last group can extend into the next."""
    last_group_rows = (
        semi_join(
            partitioned,
            broadcast(
                get_max_row_per_key(partitioned, [_RANGE_PARTITION_COLUMN], keys)
            ),
        )
        if keys
        else partitioned
    )
    partial_aggregates = last_group_rows.groupBy(_RANGE_PARTITION_COLUMN, *keys).agg(
        *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
    )
    cumulative_window = Window.partitionBy(*keys).orderBy(_RANGE_PARTITION_COLUMN)
    return partial_aggregates.select(
        *keys,
        *[
            agg.aggregate(col(name)).over(cumulative_window).alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        ],
        lead(_RANGE_PARTITION_COLUMN)
        .over(Window.orderBy(_RANGE_PARTITION_COLUMN))
        .alias(_RANGE_PARTITION_COLUMN),
    )


def compute_rank_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """For each group and distinct value, count the rows ``tied`` at that value and the rows with a ``higher`` one."""
    counts = df.groupBy(*keys, value).agg(count("*").alias("tied"))
    return with_running_aggregates(
        counts, keys, [desc(value)], higher=running_sum(col("tied"))
    )


def with_rank_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Add the ``tied`` and ``higher`` counts to each row, from which any kind of rank can be derived."""
    return join_lookup(df, compute_rank_counts(df, keys, value), [*keys, value])


def lag_one_month(value: str, keys: Sequence[str], month: str) -> Column:
    """Return the previous calendar month's value, or null if it has no row. Requires one row per key and month."""
    monthly_window = Window.partitionBy(*keys).orderBy(month)
    return when(
        lag(month).over(monthly_window) == add_months(month, -1),
        lag(value).over(monthly_window),
    )
