"""Null-safe joins that avoid sending a skewed key to a single task.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle and no later step
relies on the join's partitioning. Neither holds when rows are joined to their own per-key aggregate, or grouped
or joined again by the same key. These joins therefore also compare a hash of the join keys, seeded per join. That
gives each join its own partitioning, which meets both conditions, and a sort key that is faster to
compare than ids with a long common prefix.

The decision to broadcast a side instead is left to Spark, which has the size statistics.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    getbit,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

# Number of 64-bit words. The false positive rate is about 10% at seven million keys.
_BLOOM_FILTER_WORDS = 2**20


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join ``df`` to ``lookup_df``, which must have one row or a small, bounded number of rows per key."""
    if mismatched_keys := [
        key for key in keys if df.schema[key].dataType != lookup_df.schema[key].dataType
    ]:
        raise TypeError(
            f"the two sides differ in the type of {', '.join(mismatched_keys)}"
        )
    key_aliases = {key: f"_other_{key}" for key in keys}
    seed = crc32(" ".join([how, *lookup_df.columns]).encode())
    hash_condition = " = ".join(
        f"xxhash64({seed}, {', '.join(side)})"
        for side in (key_aliases.keys(), key_aliases.values())
    )
    join_condition = expr(
        " AND ".join(
            [
                hash_condition,
                *[f"{key} <=> {name}" for key, name in key_aliases.items()],
            ]
        )
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that have a match in ``keys``, joining on all columns of ``keys``."""
    return join_lookup(df, keys, keys.columns, "left_semi")


def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that have no match in ``keys``, joining on all columns of ``keys``."""
    return join_lookup(df, keys, keys.columns, "left_anti")


def bloom_prefilter(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop most rows with no match in ``other`` before a join shuffles them; key types must match on both sides.

    The other side's key hashes are broadcast as a Bloom filter of bounded size, which has no false negatives.
    Filtering is skipped if Spark can broadcast ``other`` itself, if ``df`` is no larger than a full bitmap, or if
    broadcast joins are disabled.
    """
    broadcast_threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if (
        broadcast_threshold < 0
        or _estimate_size_bytes(df) <= 8 * _BLOOM_FILTER_WORDS
        or _estimate_size_bytes(other) <= broadcast_threshold
    ):
        return df
    key_hash = xxhash64(*keys)
    word_index = pmod(key_hash, lit(_BLOOM_FILTER_WORDS))
    bit_index = shiftrightunsigned(key_hash, 58).cast("int")
    mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bitmap = other.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    return df.join(
        broadcast(bitmap),
        (word_index == col("_word")) & (getbit("_bits", bit_index) == 1),
        "left_semi",
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
