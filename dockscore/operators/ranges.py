"""Summarize a batch's keys as a few ranges to enable data skipping on tables sorted by key."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    lit,
    shiftright,
    substring,
    when,
)
from pyspark.sql.types import StringType

_TARGET_RANGE_COUNT = 64


def compute_key_ranges(
    df: DataFrame, key: str, granularity: int | None = None
) -> list[tuple]:
    """Return a bounded list of inclusive ranges covering all non-null values of a string or integer column.

    Keys are grouped by the longest character or bit prefix that yields few groups, so an old outlier key gets its
    own range instead of widening the range of recent keys. Choosing the ``granularity`` costs an extra scan unless
    the caller supplies it. It only affects the number of ranges; every granularity covers all keys.
    """
    key_col = col(key)
    non_null_df = df.filter(col(key).isNotNull())
    if granularity is None:
        granularity = non_null_df.agg(key_granularity(df, key)).first()[0]
    groups = non_null_df.groupBy(_build_key_prefixes(df, key)[granularity])
    return sorted(
        row[1:] for row in groups.agg(F.min(key_col), F.max(key_col)).collect()
    )


def key_granularity(df: DataFrame, key: str) -> Column:
    """Build an aggregate for the index of the longest prefix whose approximate cardinality is within the target."""
    distinct_counts = [
        approx_count_distinct(prefix, 0.2) for prefix in _build_key_prefixes(df, key)
    ]
    return coalesce(
        *[
            when(count <= _TARGET_RANGE_COUNT, granularity)
            for granularity, count in enumerate(distinct_counts)
        ]
    )


def _build_key_prefixes(df: DataFrame, key: str) -> list[Column]:
    key_col = col(key)
    if isinstance(df.schema[key].dataType, StringType):
        return [
            substring(key_col, 1, length) for length in (64, 32, 24, *range(20, -1, -1))
        ]
    return [shiftright(key_col.cast("long"), bits) for bits in range(0, 64, 3)]


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def build_key_range_filter(
    df: DataFrame, key: str, granularity: int | None = None
) -> Column:
    """Build a range filter that matches every ``key`` in ``df`` and supports Parquet predicate pushdown."""
    return (
        any_of(
            col(key).between(low, high)
            for low, high in compute_key_ranges(df, key, granularity)
        )
        | col(key).isNull()
    )
