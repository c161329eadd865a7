"""Mitigate join skew by salting hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from dockscore.operators.joins import join_lookup
from dockscore.sources.scratch import materialize

# Session config key for the maximum number of rows in a group processed by a single task.
GROUP_LIMIT_OPTION = "spark.dockscore.maxGroupRows"
_DEFAULT_GROUP_LIMIT = 50_000
_MAX_SALTED_KEYS = 10_000


def get_group_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(GROUP_LIMIT_OPTION, str(_DEFAULT_GROUP_LIMIT)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def salted_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    count_col: str,
    salt_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with one row per key, using a null-safe salted join.

    ``count_col`` is the lookup column holding each key's row count in ``df``. Hot keys are spread across tasks by
    the hash of ``salt_by``. Only the list of hottest keys, capped at ``_MAX_SALTED_KEYS``, is always broadcast.
    """
    spark = df.sparkSession
    num_salts = least(
        ceil(col(count_col) / get_group_limit(spark)),
        lit(get_shuffle_partitions(spark)),
    )
    hot_keys = lookup.select(*keys, num_salts.alias("_salts")).filter(col("_salts") > 1)
    top_hot_keys = broadcast(
        hot_keys.orderBy(desc("_salts"), *keys).limit(_MAX_SALTED_KEYS)
    )
    salt = pmod(xxhash64(salt_by), coalesce("_salts", lit(1)))
    salted_df = (
        join_lookup(df, top_hot_keys, keys, "left")
        .withColumn("_salt", salt)
        .drop("_salts")
    )
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return join_lookup(salted_df, replicated_lookup, [*keys, "_salt"], how).drop(
        "_salt"
    )


def join_sparse_lookup(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: Column
) -> DataFrame:
    """Left join a ``lookup`` that covers only a few keys. Hot keys are detected and salted even if unmatched."""
    key_counts = df.groupBy(key).agg(count("*").alias("_key_rows"))
    enriched_counts = join_lookup(
        key_counts, lookup.withColumn("_noted", lit(True)), [key], "left"
    )
    matched_or_hot_keys = enriched_counts.filter(
        col("_noted") | (col("_key_rows") > get_group_limit(df.sparkSession))
    ).drop("_noted")
    return salted_lookup(
        df, materialize(matched_or_hot_keys), [key], "_key_rows", salt_by, "left"
    ).drop("_key_rows")
