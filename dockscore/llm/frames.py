"""DataFrame transformations shared by multiple operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack each row into a ``row`` struct alongside ``columns``, avoiding name collisions with temporary columns."""
    return df.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in columns.items()],
    )


def unpack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Expand the ``row`` struct into top-level columns, adding or replacing ``columns`` by name."""
    row = col("row")
    for name, column in columns.items():
        row = row.withField(f"`{name}`", column)
    return df.select(row.alias("row")).select("row.*")


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column."""
    packed_df = pack_rows(df, added=struct)
    return unpack_rows(
        packed_df,
        **{
            name: col("added")[name]
            for name in packed_df.schema["added"].dataType.names
        },
    )


def deduplicate_by_key(df: DataFrame, key: str, order_by: Column) -> DataFrame:
    """Return the first row by ``order_by`` for each non-null key. Each task shuffles only its first row per key."""
    keyed_df = pack_rows(df, key=col(key), order=order_by).filter(
        col("key").isNotNull()
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("order"))
    return unpack_rows(
        keyed_df.withColumn("place", row_number).filter(col("place") == 1),
        **{key: col("key")},
    )


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join with ``df`` as the build side, to avoid sorting the wide side."""
    return df.hint("shuffle_hash")


def bounded_sample(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Uniformly sample up to ``size`` rows by the lowest hashes of their unique keys, independent of partitioning."""
    normalized_hash = shiftrightunsigned(xxhash64(lit(seed), key), 11) / 2.0**53
    oversample_fraction = (1.2 * size + 100) / max(df.count(), 1)
    return (
        df.filter(normalized_hash < oversample_fraction)
        .orderBy(normalized_hash, key)
        .limit(size)
    )
